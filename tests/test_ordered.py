"""Bucketed keyed scans against a brute-force scan, on random rows with a hot key and ties."""

import random

import pytest
from pyspark.sql import functions as F

from moneyweave.operators.ordered import Fill, ordered_fill, ordered_rank, time_bucket
from moneyweave.operators.lateness import mark_late, watermark_before_arrival

from tests.comparison import rows_of


def _rows(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        t = rnd.randint(0, 50_000)  # seconds; spans many 600 s buckets
        value = f"v{i}" if rnd.random() < 0.3 else None
        out.append((key, t, i, value))
    return out


def _brute_fill(rows, direction):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    result = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(rs):
            if direction == "last":
                cands = [x[3] for x in rs[: pos + 1] if x[3] is not None]
                result[r[2]] = cands[-1] if cands else None
            elif direction == "last_before":
                cands = [x[3] for x in rs[:pos] if x[3] is not None]
                result[r[2]] = cands[-1] if cands else None
            elif direction == "first":
                cands = [x[3] for x in rs[pos:] if x[3] is not None]
                result[r[2]] = cands[0] if cands else None
            elif direction == "first_after":
                cands = [x[3] for x in rs[pos + 1:] if x[3] is not None]
                result[r[2]] = cands[0] if cands else None
            else:
                cands = [x[3] for x in rs[: pos + 1] if x[3] is not None]
                result[r[2]] = max(cands) if cands else None
    return result


@pytest.mark.parametrize("direction", ["last", "last_before", "first", "first_after", "max"])
def test_fill_matches_brute_force(spark, direction):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "k string, t long, i long, v string").withColumn(
        "ts", F.timestamp_seconds("t"))
    out = ordered_fill(df, ["k"], ["ts", "i"], time_bucket(F.col("ts"), 600), [Fill("f", "v", direction)])
    got = {r["i"]: r["f"] for r in out.collect()}
    assert got == _brute_fill(rows, direction)


def test_rank_matches_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, t long, i long, v string").withColumn(
        "ts", F.timestamp_seconds("t"))
    out = ordered_rank(df, ["k"], ["ts", "i"], time_bucket(F.col("ts"), 600), name="seq")
    got = {r["i"]: r["seq"] for r in out.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(ordered, start=1):
            expected[r[2]] = pos
    assert got == expected


def test_watermark_matches_brute_force(spark):
    rnd = random.Random(3)
    wallet = [(rnd.randint(0, 5000), rnd.randint(0, 5000)) for _ in range(150)]
    session = [(rnd.randint(0, 5000), rnd.randint(0, 5000)) for _ in range(80)]
    probes = [(i, a) for i, (a, _) in enumerate(wallet)] + [(1000, -5)]  # the last probe arrives before everything
    schema = "a long, p long"

    def times(rows):
        return spark.createDataFrame(rows, schema).select(
            F.timestamp_seconds("a").alias("arrived_at"), F.timestamp_seconds("p").alias("processed_at"))

    probe_df = spark.createDataFrame(probes, "i long, a long").select("i", F.timestamp_seconds("a").alias("arrived_at"))
    out = watermark_before_arrival(probe_df, {"wallet": times(wallet), "session": times(session)}, 20, slice_seconds=60)
    got = {r["i"]: (None if r["watermark"] is None else int(r["watermark"].timestamp())) for r in out.collect()}
    for i, a in probes:
        mw = [p for x, p in wallet if x < a]
        ms = [p for x, p in session if x < a]
        want = None if not mw or not ms else min(max(mw), max(ms)) - 20
        assert got[i] == want, (i, a)


@pytest.mark.parametrize("direction", ["last_before", "first", "max"])
def test_fill_of_busy_keys_matches_brute_force(spark, direction):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k string, t long, i long, v string").withColumn("ts", F.timestamp_seconds("t"))
    out = ordered_fill(df, ["k"], ["ts", "i"], time_bucket(F.col("ts"), 600), [Fill("f", "v", direction)], busy_rows=30)
    ranked = ordered_rank(out, ["k"], ["ts", "i"], time_bucket(F.col("ts"), 600), busy_rows=30).collect()
    assert {r["i"]: r["f"] for r in ranked} == _brute_fill(rows, direction)
    for key in {r["k"] for r in ranked}:
        of_key = sorted((r["ts"], r["i"], r["seq"]) for r in ranked if r["k"] == key)
        assert [seq for _, _, seq in of_key] == list(range(1, len(of_key) + 1))


def test_late_money_is_behind_its_exact_watermark(spark):
    rnd = random.Random(8)
    wallet = [(i, t, t - rnd.choice([0, 1, 15, 25, 40, 90, 4000])) for i, t in enumerate(range(0, 3000, 7))]
    session = [(t, t - rnd.randint(0, 30)) for t in range(200, 3000, 11)]
    money = spark.createDataFrame(wallet, "i long, a long, p long").select(
        "i", F.timestamp_seconds("a").alias("arrived_at"), F.timestamp_seconds("p").alias("processed_at"))
    starts = spark.createDataFrame(session, "a long, p long").select(
        F.timestamp_seconds("a").alias("arrived_at"), F.timestamp_seconds("p").alias("processed_at"))
    marked = mark_late(money, money.select("arrived_at", "processed_at"), starts, 20)
    # Rows far from the watermark are settled by its bounds, so no row carries the exact one.
    assert marked.columns == ["i", "arrived_at", "processed_at", "is_late"]
    late = {r["i"]: r["is_late"] for r in marked.collect()}
    for i, a, p in wallet:
        w, s = [q for _, b, q in wallet if b < a], [q for b, q in session if b < a]
        assert late[i] == bool(w and s and p < min(max(w), max(s)) - 20), i


def test_fills_among_equal_rows_with_and_without_busy_keys(spark):
    rows = _rows(5)
    df = spark.createDataFrame([(k, t, i, f"g{i % 3}") for k, t, i, _ in rows], "key string, t bigint, i int, kind string")
    df = df.withColumn("ts", F.timestamp_seconds("t"))
    fills = [Fill("any", "i", "last_before"), Fill("alike", "i", "last_before", among="kind")]
    for busy_rows in (0, 1_000_000):
        out = ordered_fill(df, ["key"], ["t", "i"], time_bucket(F.col("ts"), 600), fills, busy_rows=busy_rows)
        got = {r["i"]: (r["any"], r["alike"]) for r in out.collect()}
        for key, t, i, _ in rows:
            before = sorted((u, j) for k, u, j, _ in rows if k == key and (u, j) < (t, i))
            alike = [j for _, j in before if j % 3 == i % 3]
            assert got[i] == (before[-1][1] if before else None, alike[-1] if alike else None)
