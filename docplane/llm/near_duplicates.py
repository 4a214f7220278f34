"""Near-duplicate documents: a similarity join on sets of word n-grams.

All n-grams have one global order, rare ones first, which is cut into fragments.
A document's set falls into the same fragments, and how much two documents share
is counted in each fragment separately and summed for the pair. The order also
finds the pairs worth counting: documents this similar must share an n-gram among
the first of either.

Equal sets are joined once. In a bucket of documents that share an n-gram, all
are first compared with the one that has the fewest rare n-grams, the likely
original of many copies. After that only pairs that are not yet connected are
left, so a large group of copies costs as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docplane.llm.graph import components
from docplane.llm.text import hashed_words, run_hashes
from docplane.sources.storage import stored

WORDS = 5
#: Similar means 100 * shared >= SIMILAR * united.
SIMILAR = 80
#: The n-grams with the smallest hashes speak for a set when looking for sets without any partner.
#: Of 32 drawn from two sets united, 9 or more are shared by all but 3e-11 of pairs at the limit.
SKETCH, SHARED = 32, 9
#: The global order is cut where an n-gram is in so many sets.
CUTS = (0, 4, 32, 1 << 62)


def shingles(text: str | None) -> np.ndarray:
    """The set of hashed word n-grams, sorted; a shorter text is one n-gram, one without words has none."""
    words = hashed_words(text)
    return np.unique(run_hashes(words, min(WORDS, len(words)))) if len(words) else words


def set_id(shingled: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingled.tobytes()) - (1 << 63)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(x) for x in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(x) for x in sets], "set_id": [set_id(x) for x in sets], "sketch": [x[:SKETCH].view(np.int64) for x in sets]})


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for expected, text in zip(batch["set_id"], batch["text"], strict=True):
            found = shingles(text)
            if set_id(found) == expected:
                yield pd.DataFrame({"set_id": [expected], "n": [len(found)], "items": [found.view(np.int64)]})


def _share(n: Column, numerator: int, denominator: int) -> Column:
    """The least whole number that is at least that share of ``n``."""
    return F.ceil(n * numerator / F.lit(denominator) - 1e-9)


def _with_partners(sketches: DataFrame) -> DataFrame:
    """One document (set_id, doc_id) for each set whose sketch overlaps with those of other sets."""
    keys = sketches.select("set_id", "doc_id", "n_shingles", F.explode("sketch").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high").select("key")
    enough = F.count("*") >= F.least(F.lit(SHARED), _share(F.first("n_shingles"), SIMILAR, 100))
    found = keys.join(shared, "key").groupBy("set_id", "doc_id").agg(enough.alias("enough")).where("enough")
    return found.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))


def _ordered(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """For each chosen set its size ``n`` and those n-grams that other sets have too, in the global order."""
    sets = docs.select("doc_id", "text").join(chosen, "doc_id").select("set_id", "text").mapInPandas(_listed, "set_id long, n long, items array<long>")
    sets = stored(sets, "sets")
    items = sets.select("set_id", F.explode("items").alias("item"))
    spread = items.groupBy("item").agg(F.count("*").cast("int").alias("spread")).where("spread > 1")
    # a repeated row gives a set twice: its n-grams then count twice in the order, but stand once in the set
    listed = items.join(spread, "item").groupBy("set_id").agg(F.sort_array(F.collect_set(F.struct("spread", "item"))).alias("items"))
    return stored(listed.join(sets.select("set_id", "n").distinct(), "set_id").select("set_id", "n", "items"), "ordered")


def _links(pairs: DataFrame, ordered: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar: overlaps are counted by fragment and summed."""
    within = lambda low, high: F.transform(F.filter("items", lambda x: (x["spread"] >= low) & (x["spread"] < high)), lambda x: x["item"])
    cut = F.posexplode(F.array(*[within(low, high) for low, high in zip(CUTS, CUTS[1:], strict=False)]))
    fragments = ordered.select("set_id", "n", cut.alias("fragment", "items")).where(F.size("items") > 0)
    one, two = fragments.toDF("a", "n_a", "fragment", "items_a"), fragments.toDF("b", "n_b", "fragment", "items_b")
    counted = pairs.join(one, "a").join(two, ["b", "fragment"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("items_a", "items_b")).alias("shared"))
    total = counted.groupBy("a", "b").agg(F.sum("shared").alias("shared"), (F.first("n_a") + F.first("n_b")).alias("both"))
    return total.where(F.col("shared") * 100 >= SIMILAR * (F.col("both") - F.col("shared"))).select("a", "b")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _connected_sets(ordered: DataFrame) -> DataFrame:
    """For every set with a similar one, its component (node, root)."""
    n, place = F.col("n"), F.col("place")
    placed = ordered.select("set_id", "n", (n - F.size("items")).alias("rare"), F.posexplode("items").alias("at", "item"))
    placed = placed.select("set_id", "n", F.col("item.item").alias("item"), (F.col("rare") + F.col("at") + 1).alias("place"))
    # similar sets share one of the larger's first n - 0.8 n + 1 n-grams that is among the smaller's first n - 8/9 n + 1
    first = stored(placed.where(place <= n - _share(n, SIMILAR, 100) + 1).withColumn("narrow", place <= n - _share(n, 2 * SIMILAR, 100 + SIMILAR) + 1), "first")
    hubs = first.groupBy("item").agg(F.min(F.struct((place / n).alias("rank"), "set_id", "n")).alias("hub"), F.count("*").alias("size")).where("size > 1").select("item", F.col("hub.set_id").alias("hub"), F.col("hub.n").alias("hub_n"))
    alike = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * SIMILAR
    stars = first.join(hubs, "item").where((F.col("set_id") != F.col("hub")) & alike("n", "hub_n")).select(*_pair("set_id", "hub")).distinct()
    near = stored(_links(stars, ordered), "links")
    joined = stored(components(near), "joined")

    named = lambda rows, key, name: rows.join(joined.toDF(key, name), key, "left").withColumn(name, F.coalesce(name, key))
    members = stored(named(first, "set_id", "root").join(named(hubs, "hub", "hub_root").select("item", "hub_root"), "item"), "members")
    left = members.where("root <> hub_root").select("item", *[F.col(c).alias(f"{c}_1") for c in ("set_id", "n", "place", "narrow", "root")])
    smaller = F.when(F.struct("n_1", "set_id_1") < F.struct("n", "set_id"), F.col("narrow_1")).otherwise(F.col("narrow"))
    reach = 1 + F.least(F.col("n_1") - F.col("place_1"), n - place)
    possible = (F.col("root") != F.col("root_1")) & alike("n", "n_1") & smaller & (reach * (100 + SIMILAR) >= (n + F.col("n_1")) * SIMILAR)
    others = left.join(members.drop("hub_root"), "item").where(possible).select(*_pair("set_id", "set_id_1")).distinct()
    return components(near.union(_links(others, ordered)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text) its ``n_shingles`` and its group's smallest id, ``component_id``.

    Documents are linked when the sets of their word 5-grams have a similarity
    (shared over united) of 0.8 or more; a group is what links connect. Words
    lie between ASCII white space, and A-Z counts as a-z. Null, empty and blank
    texts have no n-grams and are groups of their own; fewer than five words
    count as one n-gram. Repeated rows are kept, and null ids never name a group
    that has another.
    """
    sketches = stored(docs.select("doc_id", "text").mapInPandas(_sketched, T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_shingles long, set_id long, sketch array<long>")])), "sketches")
    some = sketches.where("n_shingles > 0")
    joined = _connected_sets(_ordered(docs, _with_partners(some)))
    named = some.select("set_id", "doc_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(smallest, "root").select("set_id", "component_id")
    out = sketches.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
