"""Removal of byte strings that an earlier document has already, found with suffix arrays.

A string of the compared length is known by an anchor, the place inside it whose
bytes hash lowest, so equal strings meet wherever they stand. Consecutive strings
with one anchor form a stretch of text. Of equal stretches only the first travels,
and only where other documents have its anchor in unlike ones. Stretches are sorted
by suffix, block by block: suffixes smaller than their successors directly, the
others by scanning the buckets of first bytes. Neighbours with a long enough common
prefix are equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docplane.llm.text import mixed

#: Bytes that an anchor's hash covers; compared strings must be at least as long.
SEED = 20
#: Long texts are read in pieces of so many bytes; anchors do not depend on where pieces end.
PIECE = 1 << 20
#: Stretches that a task gathers before it hands them on.
ROWS = 300_000


def _anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes, by its start: the hash of its anchor and the anchor's place."""
    count = len(data) - length + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    low = np.frombuffer(data, np.uint8).astype(np.uint64)
    for width in (1, 2, 4, 8, 4):
        low = mixed(low[:-width] * np.uint64(0xD6E8FEB86659FD93) + low[width:])
    # the lowest six bits hold how far ahead the lowest hash lies
    low &= ~np.uint64(63)
    size, window = 1, min(length - SEED + 1, 64)
    while size < window:
        step = min(size, window - size)
        low = np.minimum(low[:-step], low[step:] + np.uint64(step))
        size += step
    low = low[:count]
    return (low >> np.uint64(24)).view(np.int64), np.arange(count) + (low & np.uint64(63)).view(np.int64)


def stretches(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, start and stop of the stretches that together hold each string of ``length`` bytes once."""
    for at in range(0, len(data) - length + 1, PIECE):
        hashes, places = _anchors(data[at : at + PIECE + length - 1], length)
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        yield hashes[starts], at + starts, at + np.append(starts[1:], len(places)) + length - 1


def _sort_directly(starts: np.ndarray, words: np.ndarray, depth: int) -> None:
    """Sort ``starts`` by the ``depth`` bytes from there on, eight at a time and further only where they tie."""
    tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for offset in [*range(0, max(depth - 7, 1), 8), max(depth - 8, 0)]:
        if not len(tied):
            break
        word = words[starts[tied] + offset].astype(np.uint64)
        order = np.lexsort((word, group)) if offset else np.argsort(word)
        starts[tied], word = starts[tied[order]], word[order]
        new = np.concatenate(([True], (word[1:] != word[:-1]) | (group[1:] != group[:-1]), [True]))
        group = np.cumsum(new[:-1])
        more = ~(new[:-1] & new[1:])
        tied, group = tied[more], group[more]


def suffix_order(data: bytes, depth: int) -> np.ndarray:
    """All suffixes of ``data`` in the order of their first ``depth`` bytes, by two-stage sorting."""
    text, n = np.frombuffer(data, np.uint8), len(data)
    words = np.ndarray(n + depth, ">u8", data + bytes(depth + 8), strides=(1,))
    # a suffix compares with its successor as the first unequal pair of bytes after it does; the last one is larger
    change = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(change, prepend=-1))
    direct = np.flatnonzero(smaller)
    _sort_directly(direct, words, depth)
    cuts = np.searchsorted(text[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        bucket = induced[byte]
        last = np.concatenate(bucket) if bucket else np.empty(0, np.int64)
        bucket = []
        while len(last):
            bucket.append(last)
            last = last[last > 0] - 1
            last = last[text[last] == byte]
        whole = np.concatenate([*bucket, direct[cuts[byte] : cuts[byte + 1]]])
        if not len(whole):
            continue
        order.append(whole)
        before = whole[whole > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        ends = np.searchsorted(text[before], np.arange(byte + 1, 257))
        for larger in np.flatnonzero(np.diff(ends)):
            induced[byte + 1 + larger].append(before[ends[larger] : ends[larger + 1]])
    return np.concatenate(order)


def equal_strings(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in suffix order, and where in it each run of equal strings of ``length`` bytes begins."""
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_order(data, length)
    order = order[wanted[order]]
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for offset in [*range(0, length - 7, 8), length - 8]:
        word = words[order + offset]
        new[1:] |= word[1:] != word[:-1]
    return order, np.flatnonzero(new)


def digests(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A digest of each stretch's text."""
    return np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], np.uint64).view(np.int64)


def _covered(block: pd.DataFrame, length: int) -> pd.DataFrame:
    """What of a block's stretches smaller documents have; strings that other blocks may have too come with their digest."""
    columns = ["doc_id", "text_id", "start", "stop"]
    copies = block["anchor"] < 0
    decided, block = block.loc[copies, columns].assign(string=b""), block[~copies]
    if block.empty:
        return decided
    ids, document = np.unique(block["doc_id"].to_numpy(), return_inverse=True)
    code, texts = pd.factorize(block["bytes"])
    first = np.full(len(texts), len(ids))
    np.minimum.at(first, code, document)
    later = document > first[code]
    decided = pd.concat([decided, block.loc[later, columns].assign(string=b"")])

    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
    data = b"".join(texts)
    order, runs = equal_strings(data, starts, length)
    holder = np.searchsorted(begins, order, "right") - 1
    least = np.repeat(np.minimum.reduceat(first[holder], runs), np.diff(runs, append=len(order)))
    again = first[holder] > least

    places = np.sort(order[again])
    held = np.searchsorted(begins, places, "right") - 1
    new = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(held, prepend=-1) != 0))
    ends = np.append(new[1:], len(places)) - 1
    parts = [pd.DataFrame({"code": held[new], "low": places[new] - begins[held[new]], "high": places[ends] - begins[held[new]] + length, "string": b""})] if len(new) else []
    # the anchors at either end of a block may go on in its neighbours
    anchor = block["anchor"].to_numpy()
    edge = np.zeros(len(texts), bool)
    edge[code[(anchor == anchor[0]) | (anchor == anchor[-1])]] = True
    undecided = ~again & edge[holder]
    if undecided.any():
        at, own = order[undecided], holder[undecided]
        parts.append(pd.DataFrame({"code": own, "low": at - begins[own], "high": at - begins[own] + length, "string": [xxhash.xxh3_128_digest(data[x : x + length]) for x in at.tolist()]}))
    if not parts:
        return decided
    found = block.assign(code=code)[~later].merge(pd.concat(parts), on="code")
    found = found.assign(stop=found["start"] + found["high"], start=found["start"] + found["low"])
    return pd.concat([decided, found[[*columns, "string"]]])


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) with what is ``kept`` of each text, as bytes, and ``n_bytes``, ``n_removed``, ``n_spans``.

    Each byte goes that lies in a string of ``length`` bytes which also starts in a
    document with a smaller doc_id. Texts are compared as UTF-8 and as they came, so
    what goes from one document still counts for the next. Spans are the longest
    removed runs. Null texts count as empty. Texts without an id stay whole and take
    nothing from others; rows with one id count as one document. Columns of ``docs``
    named like the new ones are replaced.
    """
    if length < SEED:
        raise ValueError(f"strings of under {SEED} bytes cannot be compared")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, rows = [], [np.empty((2, 0), np.int64)]
            for at, data in enumerate(batch["_data"]):
                for hashes, starts, stops in stretches(data, length):
                    found, first = np.unique(digests(data, starts, stops), return_index=True)
                    ids.append(np.full(len(found), at))
                    rows.append(np.stack([hashes[first], found]))
            anchor, digest = np.concatenate(rows, axis=1)
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[np.concatenate(ids)] if ids else batch["doc_id"].to_numpy()[:0], "digest": digest, "anchor": anchor})

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["anchor", "doc_id", "text_id", "start", "stop", "bytes"]
        rows = []
        for batch in batches:
            for doc_id, data, known, unlike in zip(batch["doc_id"], batch["_data"], batch["known"], batch["unlike"], strict=True):
                if known is None:
                    continue
                text_id = xxhash.xxh32_intdigest(data) - (1 << 31)
                for hashes, starts, stops in stretches(data, length):
                    found = digests(data, starts, stops)
                    # neighbours overlap, so a run of known stretches is one
                    edges = np.flatnonzero(np.diff(np.isin(found, known), prepend=False, append=False))
                    rows += [(-1 - len(rows), doc_id, text_id, a, b, b"") for a, b in zip(starts[edges[::2]].tolist(), stops[edges[1::2] - 1].tolist(), strict=True)]
                    own = np.isin(found, unlike)
                    rows += [(h, doc_id, text_id, a, b, data[a:b]) for h, a, b in zip(hashes[own].tolist(), starts[own].tolist(), stops[own].tolist(), strict=True)]
                if len(rows) >= ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _covered(batch, length)

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, covers: pd.Series) -> pd.DataFrame:
        out = []
        for data, cover in zip(texts, covers, strict=True):
            text_id = xxhash.xxh32_intdigest(data) - (1 << 31) if cover is not None else None
            kept, end, spans = [], 0, 0
            for start, stop in sorted((x["start"], x["stop"]) for x in (() if cover is None else cover) if x["text_id"] == text_id):
                if start > end or not spans:
                    kept.append(data[end:start])
                    spans += 1
                end = max(end, stop)
            kept = b"".join([*kept, data[end:]])
            out.append((kept, len(data) - len(kept), spans))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    new = ("kept", "n_bytes", "n_removed", "n_spans")
    docs = docs.select(*[c for c in docs.columns if c not in new], F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_data"))
    texts = docs.select("doc_id", "_data")
    # anchors end in zero bytes; next to the row that follows they compress
    anchors = texts.where("doc_id IS NOT NULL").mapInPandas(listed, f"doc_id {kind}, digest long, anchor long")
    alike, everywhere = Window.partitionBy("anchor", "digest"), Window.partitionBy("anchor")
    # the first document with a stretch stands for all that have it, and its text is compared only with unlike ones
    first = anchors.withColumn("known", F.col("doc_id") > F.min("doc_id").over(alike))
    differ = [F.min(c).over(everywhere) < F.max(c).over(everywhere) for c in ("doc_id", "digest")]
    shared = first.withColumn("unlike", ~F.col("known") & differ[0] & differ[1]).where("known OR unlike")
    wanted = shared.groupBy("doc_id").agg(*[F.collect_set(F.when(F.col(c), F.col("digest"))).alias(c) for c in ("known", "unlike")])
    # both joins with the texts are outer ones, so that they can share one shuffle of them
    parts = texts.join(wanted, "doc_id", "left").mapInPandas(cut_out, f"anchor long, doc_id {kind}, text_id int, start long, stop long, bytes binary")
    found = parts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compared, f"doc_id {kind}, text_id int, start long, stop long, string binary")
    same = Window.partitionBy("string", F.when(F.octet_length("string") == 0, F.col("doc_id")))
    covered = found.withColumn("first", F.min("doc_id").over(same)).where("octet_length(string) = 0 OR doc_id > first")
    covers = covered.groupBy("doc_id").agg(F.collect_set(F.struct("text_id", "start", "stop")).alias("_covers"))
    out = docs.join(covers, "doc_id", "left").withColumn("_cut", cut("_data", "_covers"))
    return out.select(*[c for c in docs.columns if c != "_data"], "_cut.kept", F.octet_length("_data").cast("long").alias("n_bytes"), "_cut.n_removed", "_cut.n_spans")
