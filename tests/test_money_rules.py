"""The enrichment's rules on small money, session and patch rows built here (all ids made up)."""

import datetime as dt

from pyspark.sql import functions as F

from moneyweave.operators.dedup import dedup_exact, dedup_sliding_ttl, drop_repeats
from moneyweave.operators.profiles import (
    profile_asof,
    profile_at_watermark,
    profile_history,
    profile_snapshot,
)
from moneyweave.operators.routing import split_by_predicates
from moneyweave.operators.sessions import live_sessions, resolve_sessions

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)
MONEY_DDL = ("kafka_partition int, kafka_offset bigint, arrived_at timestamp, id string, user_id string, "
             "user_session_id string, processed_at timestamp, amount decimal(38,9), currency string, "
             "closing_balance decimal(38,9), money_type string, is_old_money_event boolean")
START_DDL = ("kafka_partition int, kafka_offset bigint, arrived_at timestamp, session_id string, user_id string, "
             "started_at timestamp, client_country_code string")
PATCH_DDL = ("kafka_partition int, kafka_offset bigint, arrived_at timestamp, id string, user_id string, "
             "processed_at timestamp, birth_year string, resident_country_code string")


def at(seconds=0, ms=0):
    return T0 + dt.timedelta(seconds=seconds, milliseconds=ms)


def money(spark, rows):
    """rows: (offset, arrived_s, id, user, session, processed_at, money_type, old)"""
    return spark.createDataFrame(
        [(0, o, at(a), i, u, s, p, None, "EUR", None, mt, old) for o, a, i, u, s, p, mt, old in rows], MONEY_DDL)


def starts(spark, rows):
    """rows: (offset, arrived, session, started_at, country)"""
    return spark.createDataFrame([(1, o, a, s, "u", t, c) for o, a, s, t, c in rows], START_DDL)


def test_sliding_ttl_renews_on_every_sighting(spark):
    rows = [(o, a, "m1", "u1", None, at(), "A", False) for o, a in [(1, 0), (2, 40), (3, 80), (4, 200)]]
    rows += [(5, 0, "m2", "u1", None, at(), "A", False), (6, 60, "m2", "u1", None, at(), "A", False)]
    rows += [(7, 0, "m3", "u1", None, at(), "A", False), (8, 0, "m3", "u1", None, at(), "A", False)]
    rows += [(9, 0, "m1", "u2", None, at(), "A", False)]
    kept = {r["kafka_offset"] for r in dedup_sliding_ttl(money(spark, rows), 60).collect()}
    # 0 and 200 pass; copies exactly one TTL apart both pass; a gap of 0 never does; another user is another event
    assert kept == {1, 4, 5, 6, 7, 9}


def test_exact_dedup_keeps_first_arrival(spark):
    rows = [(1, 30, "m1", "u1", None, at(), "A", False), (2, 10, "m1", "u1", None, at(), "A", False),
            (3, 10, "m1", "u2", None, at(), "A", False)]
    assert {r["kafka_offset"] for r in dedup_exact(money(spark, rows)).collect()} == {2, 3}


def test_start_in_force(spark):
    day = 86_400
    m = money(spark, [
        (1, 0, "a", "u", "s1", at(day), "A", False),            # exactly created + ttl: matched
        (2, 0, "b", "u", "s1", at(day, ms=1), "A", False),      # 1 ms later: expired, no later start
        (3, 0, "c", "u", "s2", at(10), "A", False),             # session starts later
        (4, 0, "d", "u", "s3", at(10), "A", False),             # unknown session
        (5, 0, "e", "u", None, at(10), "A", False),             # no session id
        (6, 0, "f", "u", "s4", at(100), "A", False),            # re-sent start: latest at or before wins
        (7, 0, "g", "u", "s5", at(50), "A", False),             # two starts at one instant: later arrival
    ])
    s = starts(spark, [
        (1, at(0), "s1", at(0), "CA"),
        (2, at(0), "s2", at(600), "FI"),
        (3, at(0), "s4", at(0), "ES"), (4, at(0), "s4", at(90), "PT"), (5, at(0), "s4", at(120), "IT"),
        (6, at(1), "s5", at(0), "NL"), (7, at(2), "s5", at(0), "BE"),
    ])
    out = {r["id"]: (r["outcome"], r["client_country_code"], r["pending_reason"])
           for r in resolve_sessions(m, s).collect()}
    assert out == {
        "a": ("matched", "CA", None), "b": ("pending", None, "expired"), "c": ("starts_later", "FI", None),
        "d": ("pending", None, "unknown"), "e": ("no_session", None, None), "f": ("matched", "PT", None),
        "g": ("matched", "BE", None),
    }


def test_live_sessions_expire_at_ttl(spark):
    s = starts(spark, [(1, at(0), "s1", at(0), "CA"), (2, at(0), "s2", at(-86_400), "FI"),
                       (3, at(0), "s3", at(10), "ES")])
    alive = {r["session_id"] for r in live_sessions(s, at(0)).collect()}
    assert alive == {"s1"}  # s2 expires exactly at as_of; s3 starts after it


def _patches(spark, rows):
    """rows: (offset, arrived, id, user, processed_at, birth_year, country)"""
    return spark.createDataFrame([(2, o, a, i, u, p, b, c) for o, a, i, u, p, b, c in rows], PATCH_DDL)


def test_profile_as_of(spark):
    m = money(spark, [(1, 0, "m1", "u1", None, at(30), "A", False), (2, 0, "m2", "u1", None, at(20), "A", False),
                      (3, 0, "m3", "u2", None, at(30), "A", False), (4, 0, "m4", "u3", None, at(5), "A", False)])
    p = _patches(spark, [
        (1, at(99), "p1", "u1", at(10), "1978", None),
        (2, at(99), "p2", "u1", at(20), None, "ES"),   # same millisecond as m2: not seen by it
        (3, at(99), "p3", "u2", at(10), None, "PT"),   # only an address known
        (4, at(99), "p4", "u3", at(10), "1990", None),
    ])
    got = {r["id"]: (r["birth_year"], r["resident_country_code"], r["has_profile"])
           for r in profile_asof(m, p).collect()}
    assert got == {"m1": ("1978", "ES", True), "m2": ("1978", None, True), "m3": (None, "PT", True),
                   "m4": (None, None, False)}


def test_snapshot_and_history(spark):
    p = _patches(spark, [
        (1, at(0), "p1", "u1", at(50), None, "ES"),
        (2, at(100), "p2", "u1", at(20), None, "FR"),   # arrives late with an older time: never wins
        (3, at(0), "p3", "u1", at(10), "1978", None),
    ])
    snap = profile_snapshot(p).collect()[0]
    assert (snap["birth_year"], snap["resident_country_code"], snap["resident_country_at"]) == ("1978", "ES", at(50))
    hist = sorted((r["valid_from"], r["valid_to"], r["birth_year"], r["resident_country_code"])
                  for r in profile_history(p).collect())
    assert hist == [(at(10), at(20), "1978", None), (at(20), at(50), "1978", "FR"), (at(50), None, "1978", "ES")]


def test_profile_at_watermark(spark):
    late = money(spark, [(1, 100, "m1", "u1", None, at(5), "A", False)]).withColumn(
        "watermark", F.lit(at(60)).cast("timestamp"))
    p = _patches(spark, [
        (1, at(50), "p1", "u1", at(40), "1978", None),   # after the money's time but before the watermark: seen
        (2, at(200), "p2", "u1", at(30), None, "ES"),    # arrives after the money: not seen
        (3, at(50), "p3", "u1", at(70), "1999", None),   # beyond the watermark: not seen
    ])
    r = profile_at_watermark(late, p).collect()[0]
    assert (r["birth_year"], r["resident_country_code"], r["has_profile"]) == ("1978", None, True)


def test_split_by_predicates(spark):
    m = money(spark, [(1, 0, "a", "u", None, at(), "A", True), (2, 0, "b", "u", "s", at(), "A", False),
                      (3, 0, "c", "u", "s", at(), "A", None)])
    routes = sorted((r["kafka_offset"], r["route"]) for r in split_by_predicates(
        m, {"old": F.col("is_old_money_event"), "no_session": F.col("user_session_id").isNull()}).collect())
    assert routes == [(1, "no_session"), (1, "old")]


def test_only_repeated_money_is_put_in_order(spark, tmp_path):
    rows = [(o, a, f"m{m}", "u1", None, at(), "A", False) for o, a, m in
            [(1, 0, 1), (2, 40, 1), (3, 80, 1), (4, 200, 1), (5, 0, 2), (6, 60, 2), (7, 5, 3), (8, 6, 4), (9, 6, 5)]]
    m = money(spark, rows)
    kept = drop_repeats(m, str(tmp_path / "repeated"))
    assert sorted(r["kafka_offset"] for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9]
    assert spark.read.parquet(str(tmp_path / "repeated")).count() == 2


def test_profiles_and_first_flags_take_one_scan(spark):
    rows = [(1, 0, "b", "u1", None, at(10), "A", False), (2, 0, "a", "u1", None, at(10), "A", False),
            (3, 0, "c", "u1", None, at(5), "B", False), (4, 0, "d", "u2", None, at(90), "A", False),
            (5, 9, "d", "u2", None, at(90), "A", False), (6, 0, "e", "u1", None, at(7000), "B", False)]
    m = money(spark, rows)
    patches = spark.createDataFrame([(0, 1, at(), "p", "u1", at(7), "1980", None)], PATCH_DDL)
    got = {r["kafka_offset"]: (r["first_occurrence"], r["birth_year"]) for r in profile_asof(m, patches, flag_first=True).collect()}
    assert got == {1: (False, "1980"), 2: (True, "1980"), 3: (True, None), 4: (True, None), 5: (False, None), 6: (False, "1980")}
