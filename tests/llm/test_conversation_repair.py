"""Conversation repair against a search of all edits. The turns are made up for the tests."""

import hashlib
import random
import re
from functools import cache

import pytest

from docplane.llm.conversation_repair import pair_grammar, repair_conversations, whole_conversations, word_matrices

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def plain(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, hash) by trying every edit of every turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults, seen = [], set()
    for _, role, text in turns:
        role, text = role or "", text or ""
        end = re.search(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)", text)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[0] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [(r or "")[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    @cache
    def best(i, state, inserted=0):
        """Least (cost, edits, lines) from turn ``i`` on; no more than three turns are ever inserted in a row."""
        ways = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        if inserted < 3:
            for role, after in NEXT[state].items():
                if role != "s":
                    ways += [(c + 3, "I" + e, (f"{NAMES[role]}:", *x)) for c, e, x in best(i, after, inserted + 1)]
        if i < len(turns):
            role, text = turns[i][1] or "", turns[i][2] or ""
            extra = 3 * (faults[i] == "truncated")
            ways += [(c + 4, "D" + e, x) for c, e, x in best(i + 1, state)]
            if faults[i] not in ("blank", "duplicate"):
                if role[:1] in NEXT[state]:
                    ways += [(c + extra, "K" + e, (f"{role}:{text}", *x)) for c, e, x in best(i + 1, NEXT[state][role[:1]])]
                ways += [(c + 3 + extra, "R" + e, (f"{NAMES[r]}:{text}", *x)) for r, after in NEXT[state].items() if r != "s" for c, e, x in best(i + 1, after)]
        return [min(ways)] if ways else []

    (cost, edits, lines), = best(0, "")
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def check(spark, conversations, **options):
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), **options)
    report = {r["conv_id"]: tuple(r)[1:] for r in repair.report.collect()}
    whole = {r["conv_id"]: tuple(r)[1:] for r in whole_conversations(repair.turns).collect()}
    assert {i: report[i] + whole[i] for i in report} == {i: plain(turns) for i, turns in conversations.items()}


def drawn(rng, length):
    role = lambda: rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None])
    text = lambda: rng.choice(["Yes.", "No!", "Why?  \n", "cut of", "", " \t", None, "é.", "More\nlines."]) if rng.random() < 0.6 else f"Turn {rng.random()}."
    return [(rng.choice([i, i, i, i + 1, None]), role(), text()) for i in range(length)]


def test_equals_a_search_of_all_edits(spark):
    rng = random.Random(0)
    conversations = {i: drawn(rng, rng.randint(1, 9)) for i in range(400)}
    conversations |= {None: [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Hello.")], 2**60 + 1: [(0, "system", "Be kind.")]}
    check(spark, conversations)


@pytest.mark.parametrize("block", [1, 2, 16])
def test_blocks_join_as_if_uncut(spark, block):
    rng = random.Random(2)
    check(spark, {i: drawn(rng, rng.randint(20, 60)) for i in range(20)}, block=block)


def test_many_equal_turns(spark):
    check(spark, {0: [(3, "user", "Again.")] * 100, 1: [(i, "user", "Again.") for i in range(100)]})


def test_no_turns(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string, at long, conv string"))
    assert repair.report.count() == 0
    assert whole_conversations(repair.turns).count() == 0


def test_grammar_gives_the_words_back():
    rng = random.Random(3)
    words = ["".join(rng.choices("uaxU", k=rng.randint(1, 40))) for _ in range(60)] + ["u" * 33, "ua" * 50]
    letters, rules, rows = pair_grammar(words)

    def spelled(i):
        return letters[i] if i < len(letters) else "".join(map(spelled, rules[i - len(letters)]))

    assert ["".join(map(spelled, row.tolist())) for row in rows] == words
    assert sum(map(len, rows)) + 2 * len(rules) < sum(map(len, words))
    assert len([*word_matrices(words)]) == len(words)
