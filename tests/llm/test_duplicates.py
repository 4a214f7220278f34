"""Near duplicates, boilerplate lines and repeated sentence spans against plain rules. All texts are made up for the tests."""

import random
import re

from docplane.llm import line_dedup, near_duplicates, sentence_dedup
from docplane.llm.graph import components


def _words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def _similar(a, b):
    sets = [{tuple(x[i : i + 5]) for i in range(max(1, len(x) - 4))} if x else set() for x in (a.lower().split(), b.lower().split())]
    return bool(sets[0] and sets[1]) and 100 * len(sets[0] & sets[1]) >= 80 * len(sets[0] | sets[1])


def test_groups_equal_all_pairs(spark, documents):
    rng = random.Random(1)
    texts = ["", None, "  ", "One two", "one TWO", "one two three"]
    for _ in range(12):
        base = _words(rng, rng.choice([8, 60, 300]))
        for changed in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(changed):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if _similar(a or "", b or ""):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(texts)).collect()}
    assert found == dict(enumerate(group))


def test_near_duplicates_of_odd_rows(documents):
    rows = near_duplicates.near_duplicates(documents([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (7, "x")])).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in rows) == [(0, 2, 3), (3, 2, 3), (3, 2, 3), (7, 1, 7)]
    assert near_duplicates.near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert len({roots[i] for i in range(61)}) == 1 and roots[100] == roots[101] != roots[0]


def test_boilerplate_goes_and_copied_content_stays(documents):
    rng = random.Random(2)
    own = [" ".join(_words(rng, 20)) for _ in range(12)]
    copied = "\n".join(" ".join(_words(rng, 12)) for _ in range(3))
    texts = [f"{x}\n All rights kept. \n" for x in own] + [copied] * 12 + [None, ""]
    docs = documents(texts, source=[f"s{i % 12}" for i in range(24)] + ["s0", None], _marked=["x"] * 26)
    rows = {r.doc_id: r for r in line_dedup.remove_boilerplate(docs.withColumnRenamed("_marked", "n_lines"), sites=10).collect()}
    assert [rows[i].text for i in range(12)] == [f"{x}\n" for x in own]
    assert all(rows[i].text == copied and rows[i].n_removed == 0 for i in range(12, 24))
    assert rows[24].text is None and rows[25].text == "" and rows[0].n_removed == 1


def test_a_large_group_of_copies_does_not_shield_a_notice(documents):
    rng = random.Random(7)
    notices = ["All rights kept by the owners of this page and of every page linked from it.", "Printed on request."]
    own = ["\n".join(" ".join(_words(rng, 3)) for _ in range(3)) for _ in range(60)]
    copied = "\n".join(" ".join(_words(rng, 12)) for _ in range(3))
    texts = ["\n".join([notices[1], x, notices[0]]) for x in [*own, *[copied] * 200]]
    rows = line_dedup.remove_boilerplate(documents(texts, source=[f"s{i % 20}" for i in range(260)]), sites=10).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.doc_id)] == own + [copied] * 200


def test_repeated_spans_go_except_the_first(documents):
    rng = random.Random(3)
    passage = " ".join(" ".join(_words(rng, 9)) + "." for _ in range(6))
    own = [" ".join(_words(rng, 30)) + ". " for _ in range(3)]
    rows = {r.doc_id: r for r in sentence_dedup.remove_repeated_spans(documents([own[0] + passage, own[1] + passage.upper() + " " + own[2], None, "", "Hi. Hi. Hi."])).collect()}
    assert rows[0].text == own[0] + passage and rows[0].n_removed == 0
    assert rows[1].text == own[1] + own[2] and rows[1].n_removed == 6
    assert rows[2].text is None and rows[3].text == "" and rows[4].text == "Hi. Hi. Hi."


def test_sentences_join_to_the_text():
    for text in ("", "a", "A b. C!? d\n\n e", "...", "\n", " x . y"):
        assert "".join(sentence_dedup.sentences(text)) == text


def test_repeated_spans_equal_a_search_of_all_pairs(documents):
    rng = random.Random(5)
    said = [" ".join(rng.choices("abcdefgh", k=rng.choice([3, 8, 13]))) + "." for _ in range(7)]
    texts = [" ".join(rng.choices(said, k=rng.randint(0, 12))) for _ in range(40)] + [None, "", "word " * 30_000, said[0]]

    def spans(own):
        for a in range(len(own)):
            for b in range(a + 2, len(own) + 1):
                if sum(len(x.split()) for x in own[a:b]) >= 25:
                    yield a, b
                    break

    split = [[x for x in re.split(r"(?<=\.) ", text or "") if x] for text in texts]
    expected = []
    for i, own in enumerate(split):
        gone = set()
        for a, b in spans(own):
            earlier = ((j, c) for j in range(i + 1) for c, d in spans(split[j]) if split[j][c:d] == own[a:b])
            if min(earlier) != (i, a):
                gone.update(range(a, b))
        expected.append([x for k, x in enumerate(own) if k not in gone])
    rows = {r.doc_id: r for r in sentence_dedup.remove_repeated_spans(documents(texts)).collect()}
    assert [(rows[i].text or "").split() for i in range(len(texts))] == [" ".join(x).split() for x in expected]
    assert sum(r.n_removed for r in rows.values()) > 20


def test_long_sentences_are_cut_into_clauses():
    text = "one, " * 12 + "two " * 12 + "; three. Short, one. "
    assert "".join(sentence_dedup.sentences(text)) == text
    assert len(sentence_dedup.sentences(text)) == 15
