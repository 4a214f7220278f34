"""Repair conversations at the least cost, so that their roles alternate.

A repaired conversation is empty, or perhaps a system turn and then user and assistant
in turns. Each turn is kept, gets another role or is deleted, and empty turns can be
inserted. Of the cheapest ways the one whose edits spell the first word in ASCII order
is taken.

Only a turn's role and fault decide, so a conversation is a word over nine symbols, and
words repeat. Equal words are handled once. Re-Pair turns frequent pairs of symbols into
rules of a grammar, and each rule has one transfer matrix: for every state of the roles
before and after it, the least cost and the edits, as a rope of the ropes it is made of.
A rule's matrix is the min-plus product of its two parts' and serves all conversations
that hold the rule. Long conversations are cut into blocks; only costs and the order of
the edits, a few numbers a block, decide the states between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cmp_to_key, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docplane.sources.storage import stored

WHITE_SPACE = " \t\n\v\f\r"
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: What the repaired turns so far end with: nothing, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: States that a further turn leads between, by its role.
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
#: Roles of the empty turns that end a conversation well.
ENDINGS = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
#: A turn's symbol if it must go. Else it is the role's initial (o for others), in upper case if the text is truncated.
MUST_GO = "x"

Rope = str | tuple  # a letter, or (length, first rope, second rope)
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def joined(a: Rope, b: Rope) -> Rope:
    return (length(a) + length(b), a, b)


def length(rope: Rope) -> int:
    return 1 if isinstance(rope, str) else rope[0]


def spelled(rope: Rope) -> str:
    letters, left = [], [rope]
    while left:
        rope = left.pop()
        if isinstance(rope, str):
            letters.append(rope)
        else:
            left += rope[:0:-1]
    return "".join(letters)


def compared(a: Rope, b: Rope) -> int:
    """Below 0 if ``a`` spells the smaller word, above if ``b`` does. Shared parts are not looked into."""
    left_a, left_b = [a], [b]
    while left_a and left_b:
        a, b = left_a.pop(), left_b.pop()
        if a is b or a == b and isinstance(a, str):
            continue
        if isinstance(a, str) and isinstance(b, str):
            return -1 if a < b else 1
        if length(a) >= length(b):
            left_a += a[:0:-1]
            left_b.append(b)
        else:
            left_b += b[:0:-1]
            left_a.append(a)
    return len(left_a) - len(left_b)


def better(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    return b is None or a[0] < b[0] or a[0] == b[0] and compared(a[1], b[1]) < 0


def product(a: Matrix, b: Matrix) -> Matrix:
    """The min-plus product: the best way through ``a`` and then ``b`` for each first and last state.

    Two ways through the same turns never spell words of which one only continues the
    other, so the better beginning stays better whatever follows.
    """
    out: Matrix = {}
    for (i, k), (cost, edits) in a.items():
        for (k2, j), (more, rest) in b.items():
            if k == k2 and better(way := (cost + more, joined(edits, rest)), out.get((i, j))):
                out[i, j] = way
    return out


def symbol_matrix(symbol: str) -> Matrix:
    """The ways past one turn: its edit, and before it up to two inserted turns."""
    role, extra = symbol.lower(), TRUNCATED * symbol.isupper()
    out: Matrix = {}
    for begin in range(4):
        state, inserted = begin, ""
        for _ in range(3):
            ways = [(state, DELETE, "D")]
            if symbol != MUST_GO:
                ways += [(STEPS[role][state], extra, "K")] if state in STEPS[role] else []
                ways += [(STEPS[r][state], REROLE + extra, "R") for r in "ua" if state in STEPS[r]]
            for end, cost, letter in ways:
                way = INSERT * len(inserted) + cost, reduce(lambda rope, x: joined(x, rope), inserted, letter)
                if better(way, out.get((begin, end))):
                    out[begin, end] = way
            state, inserted = USER if state != USER else ASSISTANT, inserted + "I"
    return out


def pair_grammar(words: list[str]) -> tuple[list[str], list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: the letters, a pair of earlier symbols for each rule, and the words in letters and rules.

    Each round replaces the most frequent pairs that have no symbol in common, until
    no pair comes twice.
    """
    letters = sorted(set("".join(words)))
    number = {x: i for i, x in enumerate(letters)}
    row = np.array([i for word in words for i in (*(number[x] for x in word), -1)], np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        pairs = np.where((row[:-1] >= 0) & (row[1:] >= 0), row[:-1] << 32 | row[1:], -1)
        kinds, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        used, chosen = set(), {}
        for pair in kinds[counts > 1][np.argsort(-counts[counts > 1], kind="stable")].tolist():
            parts = pair >> 32, pair & (2**32 - 1)
            if used.isdisjoint(parts):
                used.update(parts)
                chosen[pair] = len(letters) + len(rules)
                rules.append(parts)
        at = np.flatnonzero(np.isin(pairs, [*chosen]))
        if not len(at):
            break
        # of pairs that overlap, as in a run of one symbol, every second is replaced
        begins = np.flatnonzero(np.append(True, np.diff(at) > 1))
        at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))) % 2 == 0]
        row[at] = [chosen[x] for x in pairs[at].tolist()]
        row = np.delete(row, at + 1)
    return letters, rules, np.split(row[row >= 0], np.flatnonzero(row < 0) - np.arange(len(words)))[: len(words)]


def word_matrices(words: list[str]) -> Iterator[Matrix]:
    """The matrix of each word; each rule of the words' grammar is worked out once."""
    letters, rules, rows = pair_grammar(words)
    matrices = [symbol_matrix(x) for x in letters]
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    for row in rows:
        yield reduce(product, [matrices[i] for i in row.tolist()])


def best_states(costs: list[list[int | None]], orders: list[list[int | None]]) -> tuple[int, list[int]]:
    """The least cost of a whole conversation, and the states around its blocks.

    For each block, ``costs`` has the cost from state i to j at 4 * i + j and ``orders``
    the place of its edits in ASCII order. The blocks are gone through from the last on.
    """
    after = [(INSERT * len(ENDINGS[i]), len(ENDINGS[i])) for i in range(4)]
    ways = []
    for cost, order in zip(reversed(costs), reversed(orders), strict=True):
        best = [min(((cost[4 * i + j] + after[j][0], order[4 * i + j], after[j][1], j) for j in range(4) if cost[4 * i + j] is not None), default=None) for i in range(4)]
        places = sorted({x[1:3] for x in best if x})
        after = [(x[0], places.index(x[1:3])) if x else (10**15, 0) for x in best]
        ways.append([x[3] if x else 0 for x in best])
    states = [START]
    for way in reversed(ways):
        states.append(way[states[-1]])
    return after[START][0], states


def outcomes(edits: str, state: int, symbols: str) -> list[tuple[str, str]]:
    """For each turn its edits and the roles that stand there now: u and a for new ones, = for its own."""
    out, letters, roles = [], "", ""
    turn = iter(symbols)
    for letter in edits:
        letters += letter
        if letter != "I":
            role = next(turn).lower()
        if letter == "K":
            roles, state = f"{roles}=", STEPS[role][state]
        elif letter != "D":
            role = "a" if state == USER else "u"
            roles, state = roles + role, STEPS[role][state]
        if letter != "I":
            out.append((letters, roles))
            letters = roles = ""
    return out


@dataclass
class Repair:
    """``report``: a row for each conversation. ``turns``: each old turn with its edits and what stands there now."""

    report: DataFrame
    turns: DataFrame


def coded(text: Column, role: Column, repeated: Column) -> tuple[Column, Column]:
    """A turn's first fault (null if none), and its symbol."""
    trimmed = F.rtrim(text, F.lit(WHITE_SPACE))
    fault = F.when(trimmed == "", "blank").when(repeated, "duplicate").when(~F.right(trimmed, F.lit(1)).isin(*".!?"), "truncated")
    initial = F.left(role, F.lit(1))
    known = F.when(initial.isin(*"sua"), initial).otherwise("o")
    return fault, F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", F.upper(known)).otherwise(known)


def repair_conversations(turns: DataFrame, block: int = 1024) -> Repair:
    """Repair the conversations in ``turns`` (conv_id, turn, role, text).

    Turns follow ``turn``, nulls first; those of one number the role, the text's first 100
    characters and its hash.
    A null role or text counts as empty, and a null conv_id is a conversation of its own.
    A turn is *blank* without a character other than ASCII white space, else a *duplicate*
    if an earlier turn has its role and text, else *truncated* if it doesn't end with
    ``.``, ``!`` or ``?``. Keeping a turn costs nothing, another role 3, deleting 4, an
    inserted turn 3, and a truncated turn that stays 3. Blank turns and duplicates must go.

    The report has conv_id, gaps (missing numbers between the smallest and the largest),
    the number of each fault, illegal (neighbours whose roles may not follow each other)
    and cost. The turns have conv_id, at (their order), edits (I, K, R, D) and lines: an
    array of the role and text that stand there now. Equal turns share a row.
    """
    own = F.struct("conv_id").alias("conv")  # a struct is never null, so that joins find a null id
    rows = turns.select(own, F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.md5(F.concat("role", F.lit("\0"), "text")).alias("said")
    again = rows.select("conv", "turn", said).groupBy("conv", "said").agg(F.min(F.struct("turn")).alias("first"), F.max(F.struct("turn")).alias("last")).where("first <> last").drop("last")
    equal = rows.groupBy("conv", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")).withColumn("said", said)
    fault, symbol = coded(F.col("text"), F.col("role"), F.coalesce(F.col("first") != F.struct("turn"), F.lit(False)))
    order = ["conv", "turn", "role", F.left("text", F.lit(100)), "said"]
    laid = equal.join(again, ["conv", "said"], "left").withColumns({"fault": fault, "symbol": symbol}).repartitionByRange(*order).sortWithinPartitions(*order)
    # the numbers grow along the order, also from one partition to the next
    laid = stored(laid.select(F.monotonically_increasing_id().alias("at"), "conv", "turn", "role", "text", "copies", "fault", "symbol"), "turns")

    initial = F.when(F.left("role", F.lit(1)).isin(*"sua"), F.left("role", F.lit(1))).otherwise("o")
    listed = F.sort_array(F.collect_list(F.struct("at", "symbol", initial.alias("initial"))))
    cut = laid.groupBy("conv", F.floor(F.col("at") / block).alias("block")).agg(listed.alias("rows"))
    cut = cut.select("conv", "block", F.col("rows.at").alias("ats"), F.array_join("rows.symbol", "").alias("symbols"), F.array_join("rows.initial", "").alias("initials"))

    def worked_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for matrix in word_matrices(batch["symbols"].tolist()):
                ways = [matrix.get((i, j)) for i in range(4) for j in range(4)]
                edits = [x and spelled(x[1]) for x in ways]
                places = {x: i for i, x in enumerate(sorted({x for x in edits if x}))}
                out.append(([x and x[0] for x in ways], [places.get(x) for x in edits], edits))
            yield pd.DataFrame({"symbols": batch["symbols"], **{name: [x[i] for x in out] for i, name in enumerate(("costs", "orders", "edits"))}})

    words = cut.select("symbols").distinct().mapInPandas(worked_out, "symbols string, costs array<long>, orders array<int>, edits array<string>")
    cut = stored(cut.join(words, "symbols"), "turn-blocks")

    @F.pandas_udf("cost long, states array<int>")
    def best(costs: pd.Series, orders: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_states([*map(plain, c)], [*map(plain, o)]) for c, o in zip(costs, orders, strict=True)], columns=["cost", "states"])

    legal = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    sums = F.sort_array(F.collect_list(F.struct("block", "costs", "orders", F.left("initials", F.lit(1)).alias("head"), F.right("initials", F.lit(1)).alias("tail"))))
    whole = cut.groupBy("conv").agg(F.sum(F.length("initials") - 1 - legal).alias("inside"), sums.alias("blocks")).withColumn("best", best("blocks.costs", "blocks.orders"))
    seams = F.zip_with(F.slice("blocks", 1, F.size("blocks") - 1), F.slice("blocks", 2, F.size("blocks")), lambda a, b: F.concat(a["tail"], b["head"]))
    whole = stored(whole.select("conv", (F.col("inside") + F.size(F.filter(seams, lambda x: ~x.isin("su", "ua", "au")))).alias("illegal"), "best.cost", "best.states", F.col("blocks.block").alias("order")), "conversations")

    copies = F.col("copies") - 1
    is_blank = F.coalesce(F.col("fault") == "blank", F.lit(False))
    counts = laid.groupBy("conv").agg(
        (F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)) - F.count_distinct("turn")).alias("gaps"),
        F.sum(F.when(is_blank, F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(is_blank, 0).otherwise(copies + F.when(F.col("fault") == "duplicate", 1).otherwise(0))).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"),
        F.sum(copies).alias("extra"),
    )
    report = counts.join(whole, "conv").select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("extra")).alias("illegal"), (F.col("cost") + DELETE * F.col("extra")).alias("cost"))
    return Repair(report, edited(laid, cut, whole))


def plain(values: np.ndarray) -> list[int | None]:
    return [None if x is None or x != x else int(x) for x in values]


def edited(laid: DataFrame, cut: DataFrame, whole: DataFrame) -> DataFrame:
    """Each turn with its edits, and the lines that stand there now."""

    @F.pandas_udf("array<struct<edits string, roles string>>")
    def outcome(edits: pd.Series, state: pd.Series, symbols: pd.Series) -> pd.Series:
        return pd.Series([outcomes(*x) for x in zip(edits, state, symbols, strict=True)])

    way = whole.select("conv", F.posexplode("order").alias("i", "block"), "states").select("conv", "block", F.get("states", "i").alias("from"), F.get("states", F.col("i") + 1).alias("to"), (F.col("i") + 2 == F.size("states")).alias("ends"))
    done = cut.join(way, ["conv", "block"]).withColumn("each", outcome(F.get("edits", 4 * F.col("from") + F.col("to")), "from", "symbols"))
    ending = F.when(F.col("ends") & (F.col("i") + 1 == F.size("ats")), F.get(F.array(*[F.lit(ENDINGS[i]) for i in range(4)]), "to")).otherwise("")
    each = done.select("ats", "each", "ends", "to", F.posexplode("ats").alias("i", "at")).select("at", F.get("each", "i").alias("now"), ending.alias("ending"))
    role = lambda x: F.when(x == "u", "user").when(x == "a", "assistant").otherwise(F.col("role"))
    roles = F.filter(F.split(F.concat("now.roles", "ending"), ""), lambda x: x != "")
    # the turn itself stands last, before an ending, unless it is deleted
    place = F.when(F.endswith("now.edits", F.lit("D")), -1).otherwise(F.length("now.roles") - 1)
    lines = F.transform(roles, lambda x, i: F.struct(role(x).alias("role"), F.when(i == place, F.col("text")).otherwise("").alias("text")))
    edits = F.concat("now.edits", F.repeat(F.lit("D"), (F.col("copies") - 1).cast("int")), F.repeat(F.lit("I"), F.length("ending")))
    return laid.join(each, "at").select("conv.conv_id", "at", edits.alias("edits"), lines.alias("lines"))


def whole_conversations(turns: DataFrame) -> DataFrame:
    """The edits of each conversation in ``Repair.turns`` as one word, and the SHA-256 of its ``role:text`` lines.

    A conversation is hashed line by line as its turns stream past; none is held in memory.
    """
    text = F.transform("lines", lambda x: F.concat(x["role"], F.lit(":"), x["text"]))
    rows = turns.select("conv_id", "at", "edits", F.when(F.size("lines") > 0, F.array_join(text, "\n")).alias("text"))

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, edits, digest, begun = None, [], None, False

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"conv_id": now, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}], schema)

        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv, edit, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edits", "text")), strict=True):
                if digest is None or conv != now:
                    if digest is not None:
                        yield row()
                    now, edits, digest, begun = conv, [], hashlib.sha256(), False
                edits.append(edit)
                if text is not None:
                    digest.update(f"\n{text}".encode() if begun else text.encode())
                    begun = True
        if digest is not None:
            yield row()

    schema = T.StructType([turns.schema["conv_id"], T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(streamed, schema)
