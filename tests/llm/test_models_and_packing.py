"""Classifiers on held-out rows, packing by round trip, shards by their law, search and leaks by brute force. All texts are made up."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docplane.llm import decontamination, jobs, language, packing, quality, sharding
from docplane.llm.tokens import WordTokens, default_vocabulary


def test_held_out_quality_and_language(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in jobs.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = [r for r in jobs.document_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in held]) > 0.97


def test_models_without_labels(spark, documents):
    docs = documents(["Some text", None, "", "123"], lang=[None] * 4)
    rows = language.identify_languages(docs, language.fit_languages(docs)).collect()
    assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())


@pytest.mark.parametrize("text", ["", "It's the END,,, of it!", "Überschön éa éa 12ab3 ΣΑΣ", "a<|endoftext|>b <|x", "x\x1cy &&& the### don't. 'sos", "ß İstanbul ǅ"])
def test_tokens_equal_the_tokenizer(text):
    path = default_vocabulary()
    assert WordTokens(path).ids(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(documents):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["red", "green", "blue", "stone", "river"], k=rng.choice([0, 3, 50, 700]))) for _ in range(40)] + [None]
    rows = packing.pack(documents(texts).coalesce(2), window=256, shard_tokens=5000).toPandas()
    sizes = rows.groupby("sequence_id")["length"].sum()
    assert all(n == 256 or n & (n - 1) == 0 for n in sizes)
    for key, start, total in (("doc_id", "start", rows.groupby("doc_id")["doc_tokens"].first()), ("sequence_id", "offset", sizes)):
        for k, own in rows.sort_values(start).groupby(key):
            assert own[start].tolist() == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() == total[k]


def test_the_whole_text_finds_the_next_document():
    rare, shared = [900] * 40, list(range(100, 160))
    others = [[*range(200 + 20 * i, 220 + 20 * i), *shared[i : i + 2]] for i in range(20)]
    docs = [np.array(x, np.uint32) for x in [rare + shared, [900, *range(700, 710)], *others, shared]]
    assert packing.neighbour_order(docs, 4096)[:2] == [0, len(docs) - 1]


def test_similar_documents_from_all_partitions_share_a_shard(documents):
    rng = random.Random(10)
    topics = [["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)] for _ in range(60)]
    texts = [" ".join(rng.sample(topics[i % 60], 50)) for i in range(240)]
    rows = packing.pack(documents(texts).repartition(4), window=512, shard_tokens=8000).toPandas()
    shared = rows.groupby("sequence_id")["doc_id"].agg(lambda x: len(set(x)) - len({i % 60 for i in x}))
    # three of each topic's four documents can follow one of their own
    assert shared.sum() > 60


def test_texts_are_tokenized_together():
    tokens, plain = WordTokens(default_vocabulary()), Tokenizer.from_file(default_vocabulary())
    texts = ["left out", "Stone, stone. STONE! stone", None, "", " a.b, 'twas  it's\té, ", "Red <|endoftext|> Red", "..."]
    found = tokens.lists(pa.array(texts)[1:], end=2, at_once=3).to_pylist()
    expected = [[*plain.encode(x or "", add_special_tokens=False).ids, 2] for x in texts[1:]]
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == expected
    # a word is kept once, whatever marks follow it
    assert [x for x in tokens.words if x.startswith(b"stone")] == [b"stone"]


def test_large_batches_are_tokenized_in_parts():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(8)), "text": ["a" * 6, None, "b" * 6, "c" * 50, "", "d", "e" * 9, "f"]})
    parts = list(packing.parts_of(batch, "text", size=10))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert len(parts) > 2 and all(sum(len(t or "") for t in x["text"].to_pylist()[1:]) < 10 for x in parts)
    assert [len(x) for x in packing.parts_of(batch.slice(0, 0), "text")] == [0]


def test_a_new_shard_only_takes_rows(spark):
    rows = sharding.assign_shards(spark.range(4000).withColumnRenamed("id", "doc_id"), [1, 1, 2]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    counts = Counter(r.shard for r in rows)
    assert abs(counts[2] / 4000 - 0.5) < 0.05 and 0 < sum(r.grown_shard == 3 for r in rows) < 1200
    numbered = sharding.number_within(spark.createDataFrame(rows), "shard", ["doc_id"], block_rows=100).collect()
    assert all(sorted(r.slot for r in numbered if r.shard == s) == list(range(n)) for s, n in counts.items())


def test_leaks_are_found_also_when_rephrased(spark, documents):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(30)] for _ in range(5)]
    changed = [word() if i % 6 == 2 else w for i, w in enumerate(items[1])]
    other = lambda: [word() for _ in range(100)]
    texts = [" ".join(other() + items[0] + other()), " ".join(other() + changed + other()), " ".join(other()), None, ""]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None)], "item_id long, text string")
    index = decontamination.fit_latent(documents(texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(texts), index).collect()) == [(0, 0), (1, 1)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(documents(texts), index).collect()) == [2, 3, 4]


def test_copies_of_a_large_benchmark_are_found(spark, documents):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    text = lambda n: [words[min(2999, int(rng.paretovariate(0.4)))] for _ in range(n)]
    items = [text(40) for _ in range(3000)]
    texts = [" ".join(text(50) + items[i] + text(50)) for i in range(0, 3000, 10)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(documents(texts), decontamination.fit_latent(documents(texts), benchmark)).collect()
    assert {(i, 10 * i) for i in range(300)} <= {(r.doc_id, r.item_id) for r in found}


def test_a_leak_in_most_passages_is_found(spark, documents):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    item = " ".join(word() for _ in range(30))
    texts = [item] * 300 + [" ".join(word() for _ in range(60)) for _ in range(50)]
    index = decontamination.fit_latent(documents(texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in decontamination.find_leaks(documents(texts), index).collect()) == list(range(300))


def test_vocabulary_comes_from_the_environment():
    assert os.path.exists(default_vocabulary())


def test_latent_spaces_are_learned_from_every_document(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=12)) for _ in range(3000)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    # which documents there are matters, how they are numbered does not
    spaces = [decontamination.fit_latent(spark.createDataFrame([(i + n, x) for i, x in enumerate(texts)], "doc_id long, text string"), benchmark, rank=4).blocks[0].loadings for n in (0, 10_000)]
    assert np.allclose(*spaces, atol=1e-3)


def test_products_are_those_of_the_matrix_of_counts():
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 9, 50)
    words, basis = rng.integers(0, 20, sizes.sum()), rng.normal(size=(20, 3))
    counts = np.zeros((50, 20))
    np.add.at(counts, (np.repeat(np.arange(50), sizes), words), 1)
    for at_once in (1, 30, 1000):
        assert np.allclose(decontamination.products(words, sizes, basis, at_once), counts.T @ counts @ basis)
