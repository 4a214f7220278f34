"""Per-key history stays exact when one key spreads over many partitions."""

import datetime as dt
import random

from docplane.operators.history import ordered_history


def plain(rows, days):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[2], r[0]))
        total = None
        for i, r in enumerate(items):
            if r[3] is not None:
                total = (total or 0.0) + r[3]
            lo = r[2] - dt.timedelta(days=days)
            n = sum(1 for x in items if lo <= x[2] <= r[2])
            out[r[0]] = (i + 1, items[i - 1][2] if i else None, total, n)
    return out


def test_hot_key_over_many_partitions(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        # made-up orders: key "hot" holds about two thirds of them; equal times occur
        key = "hot" if rng.random() < 0.66 else f"k{rng.randrange(40)}"
        when = start + dt.timedelta(hours=rng.randrange(0, 24 * 200, 3))
        value = None if rng.random() < 0.05 else round(rng.uniform(1, 100), 2)
        rows.append((f"id{i:05d}", key, when, value))
    df = spark.createDataFrame(rows, "id string, k string, t timestamp_ntz, v double")
    got = {r.id: (r.seq, r.prev_time, r.running_total, r.in_window) for r in ordered_history(df, "k", "t", "id", "v", 30, partitions=16).collect()}
    expect = plain(rows, 30)
    assert got.keys() == expect.keys()
    for k, (seq, prev, total, n) in expect.items():
        g = got[k]
        assert (g[0], g[1], g[3]) == (seq, prev, n), k
        assert (g[2] is None and total is None) or abs(g[2] - total) < 1e-6, k
