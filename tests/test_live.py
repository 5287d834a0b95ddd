"""The live enrichment with Spark's own state, against plain Python over the same messages."""

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from moneyweave.plans.enrichment import ENRICHED_COLUMNS, enriched_table
from moneyweave.plans.inputs import money_events, patches, session_starts, valid_events
from moneyweave.session import new_run_dir
from moneyweave.sources.tables import TOPICS, read_session_directory
from moneyweave.streaming import live, replay
from moneyweave.streaming.runner import raw_logs
from moneyweave.streaming.stages import HandleOnce, Stage

DAY = dt.timedelta(days=1)


def watermarks(spark, folder):
    """The watermark of each arrival day's micro-batch."""
    times = {t: [(r[0].date(), r[1]) for r in valid_events(spark, folder, t).select("arrived_at", "processed_at").collect()] for t in TOPICS}
    days = sorted({r["d"] for r in raw_logs(spark, folder).select(F.to_date("arrived_at").alias("d")).distinct().collect()})
    marks = {}
    for day in days:
        greatest = [max((at for arrived, at in rows if arrived < day), default=None) for rows in times.values()]
        marks[day] = None if None in greatest else min(greatest) - dt.timedelta(seconds=20)
    return marks


def expected_late_profiles(spark, folder):
    marks, changes = watermarks(spark, folder), patches(spark, folder).collect()
    rows = []
    for m in money_events(spark, folder).collect():
        day = m.arrived_at.date()
        mark = marks[day]
        if mark is None or m.processed_at >= mark:
            continue
        known = [p for p in changes if p.user_id == m.user_id and p.arrived_at.date() < day and p.processed_at <= mark]
        values = []
        for name in ("birth_year", "resident_country_code"):
            having = [p for p in known if p[name] is not None]
            values.append(max(having, key=lambda p: (p.processed_at, p.id))[name] if having else None)
        rows.append((m.kafka_partition, m.kafka_offset, m.id, m.user_id, m.processed_at, mark, *values, values != [None, None]))
    return sorted(rows)


def expected_state(spark, folder):
    marks, changes = watermarks(spark, folder), patches(spark, folder).collect()
    starts, money = session_starts(spark, folder).collect(), sorted(money_events(spark, folder).collect(), key=lambda m: m.arrived_at)
    last, passing = {}, []
    for m in money:
        before = last.get((m.user_id, m.id))
        last[m.user_id, m.id] = m.arrived_at
        if before is None or m.arrived_at - before >= dt.timedelta(seconds=60):
            passing.append(m)
    rows = []
    for day, mark in marks.items():
        begun = [s for s in starts if s.arrived_at.date() <= day]
        known = [p for p in changes if p.arrived_at.date() <= day]
        if mark is None:
            rows.append((day, None, len({s.session_id for s in begun}), 0, len(known), 0))
            continue

        def served(m):
            own = [s.started_at for s in begun if s.session_id == m.user_session_id]
            return any(s > m.processed_at or s <= m.processed_at <= s + DAY for s in own)

        def on_time(m):
            own_mark = marks[m.arrived_at.date()]
            return own_mark is None or m.processed_at >= own_mark

        held = [m for m in passing if m.arrived_at.date() <= day and not m.is_old_money_event and m.user_session_id
                and on_time(m) and m.processed_at <= mark and not served(m)]
        rows.append((day, mark, len({s.session_id for s in begun if s.started_at + DAY > mark}),
                     len({p.user_id for p in known if p.processed_at <= mark}), sum(p.processed_at > mark for p in known), len(held)))
    return rows


def test_state_after_every_micro_batch(spark, made_up):
    found = [tuple(r) for r in replay.monitor_running_job(spark, made_up).orderBy("day").collect()]
    assert found == expected_state(spark, made_up)
    assert found[-1][5] > 0 and max(r[2] for r in found[2:]) < 12  # money is held, and sessions leave the state


def test_late_money_takes_the_profile_of_earlier_micro_batches(spark, made_up, monkeypatch):
    roots = []
    monkeypatch.setattr(replay, "new_run_dir", lambda *job: roots.append(new_run_dir(*job)) or roots[-1])
    found = sorted(tuple(r) for r in replay.stream_late_profile_exact(spark, made_up).collect())
    assert found == expected_late_profiles(spark, made_up) and len(found) > 20
    assert replay.state_table(spark, roots[0], "starts").count() == 0  # money on time is not joined in vain


def test_one_micro_batch_gives_the_rows_of_the_batch_job_once(spark, made_up):
    root = replay.Replay(spark, new_run_dir(spark, "test-live"))
    log = raw_logs(spark, made_up)
    root.land_rows(log)
    lookup = live.table_lookup(read_session_directory(spark, made_up))
    query = live.start(live.enriched_stream(root.records(), lookup), root.root)
    query.processAllAvailable()
    query.stop()
    root.land_rows(log)  # read again by a query started anew
    query = live.start(live.enriched_stream(root.records(), lookup), root.root)
    query.processAllAvailable()
    root.close(query)
    found = spark.read.parquet(f"{root.root}/enriched").select(*ENRICHED_COLUMNS)
    expected = enriched_table(spark, made_up, late=False)
    assert found.count() == expected.count() > 100
    assert found.exceptAll(expected).count() == 0


class ListState:
    """A list of a stage's state, held in memory."""

    def __init__(self):
        self.rows = []

    def get(self):
        return iter(self.rows)

    def put(self, rows):
        self.rows = rows


def test_a_long_history_is_handed_on_row_by_row():
    once, state, read = HandleOnce(), ListState(), []
    once.init(SimpleNamespace(getListState=lambda name, schema: state))

    def rows(offsets):
        for offset in offsets:
            read.append(offset)
            yield SimpleNamespace(kafka_offset=offset, kind="money")

    handed_on = once.handleInputRows(None, rows([5, 6, 5, 9]), None)
    assert next(handed_on).kafka_offset == 5 and read == [5]
    assert [row.kafka_offset for row in handed_on] == [6, 9]
    assert state.rows == [(5, 6), (9, 9)]
    assert [row.kafka_offset for row in once.handleInputRows(None, rows([6, 7, 9]), None)] == [7]
    assert state.rows == [(5, 7), (9, 9)]


def test_a_key_is_visited_once_in_a_micro_batch():
    visits = []

    class Visits(Stage):
        def advance(self, key, rows, watermark):
            visits.append((key, rows))
            return iter(())

    stage, now = Visits(), SimpleNamespace(getCurrentWatermarkInMs=lambda: 5)
    stage.init(None)
    assert not list(stage.handleInputRows(("a",), iter([1, 2]), now))
    for key in ("a", "b", "b"):  # two timers of one key may end together
        assert not list(stage.handleExpiredTimer((key,), now, None))
    assert visits == [(("a",), [1, 2]), (("b",), [])]
    stage.init(None)
    assert not list(stage.handleExpiredTimer(("a",), now, None)) and len(visits) == 3


def test_a_stream_takes_no_more_state_partitions_than_cores(spark):
    chosen = []

    class Writer:
        def __getattr__(self, name):
            return lambda *args, **options: self

        def start(self):
            chosen.append(int(spark.conf.get("spark.sql.shuffle.partitions")))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        live.start(SimpleNamespace(sparkSession=spark, writeStream=Writer()), "unused")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert chosen == [spark.sparkContext.defaultParallelism]
