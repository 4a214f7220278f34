"""Quality rules against plain counts, and the cascade's order."""

import re
from collections import Counter

import numpy as np
import pytest

from docplane.llm.quality_rules import BASE, COUNTS, RULES, Measures, apply_rules, cascade_order

PLAIN = "the quick brown fox jumps over a lazy dog while seven other animals look on from behind their own quiet hedges today"
TEXTS = [
    PLAIN,
    PLAIN + "\n" + PLAIN,
    "one two three four five six seven eight nine ten " * 4,
    "a\n\n a \n\t\na\nb\n a ",
    "#buy| now& " * 30,
    "word joined by a no-break space, naïve 東京 🙂" * 2,
    "stop " * 50,
    "",
    None,
    " \n\t ",
    "same " * 40_000,
    PLAIN,
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    return *counts, len(words) < 20 or 100 * len(repeated) > 30 * len(words)


def test_counts_equal_plain_ones(spark, documents):
    rows = apply_rules(documents(TEXTS)).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in (*COUNTS, "base_failed")) for r in rows] == [plain(x) for x in TEXTS]
    assert [r["doc_id"] for r in rows if r["kept"]] == [0, 11]


def test_labelled_documents(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/sf0.01/{x}.parquet") for x in ("documents", "labels")]
    rows = apply_rules(tables[0]).join(tables[1], "doc_id").select("quality", "kept", "n_words").collect()
    good, bad = ([r["kept"] for r in rows if r["quality"] == q and r["n_words"] >= 20] for q in (1, 0))
    assert np.mean(good) > 0.98
    assert np.mean(bad) < 0.05


def test_odd_rows(spark, documents):
    assert apply_rules(documents([]).limit(0)).count() == 0
    rows = apply_rules(documents([(None, PLAIN), (2**60 + 1, PLAIN), (2**60 + 1, None)], KEPT=["x", "y", "z"], doc=["p", "q", "r"]))
    assert rows.columns == ["doc_id", "text", "doc", *COUNTS, "base_failed", "kept"]
    assert sorted((str(r["doc_id"]), r["doc"], r["kept"]) for r in rows.collect()) == [(str(2**60 + 1), "q", True), (str(2**60 + 1), "r", False), ("None", "p", True)]


def test_order_follows_rejections_per_second():
    broken = np.array([[1, 1, 0, 0], [1, 1, 0, 0], [1, 0, 0, 1], [0, 0, 0, 0]], bool)
    # the second rule rejects most a second; what the first adds then is as much as the fourth, at more cost
    assert cascade_order(broken, np.array([3.0, 1.0, 0.5, 2.0])) == [1, 3, 2, 0]
    assert cascade_order(np.zeros((0, 3), bool), np.array([2.0, 0.0, 1.0])) == [1, 2, 0]


@pytest.mark.parametrize("rule", [*BASE, *RULES], ids=lambda r: r.name)
def test_every_rule_takes_any_text(rule):
    assert all(rule.broken(Measures(x)) in (True, False) for x in TEXTS)
