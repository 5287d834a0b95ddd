"""Streaming jobs against their batch counterparts, and a stop and restart of the enrichment stream."""

import datetime as dt
import json
import os

import pandas as pd

from moneyweave.plans import money
from moneyweave.plans.enrichment import ENRICHED_COLUMNS, run_enrichment
from moneyweave.plans.incremental import enrichment_step
from moneyweave.session import new_run_dir
from moneyweave.sources.tables import read_session_directory
from moneyweave.streaming import jobs
from moneyweave.streaming.runner import close_stream, outputs, run_stream, stage_logs
from moneyweave.testing import multiset_diff


def _same(a, b):
    cols = list(b.columns)
    x, y = multiset_diff(a.toPandas()[cols], b.toPandas(), cols)
    assert not x and not y, (x[:3], y[:3])


def test_stream_enrichment_equals_batch_without_late_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    batch = spark.read.parquet(run_enrichment(spark, folder, late=False).path("enriched"))
    _same(jobs.stream_enrich_transactions(spark, folder), batch)


def test_stream_session_and_first_flags_equal_batch(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    _same(jobs.stream_session_join(spark, folder), money.session_join(spark, folder))
    _same(jobs.stream_first_occurrence(spark, folder), money.first_occurrence(spark, folder))


def test_restart_writes_exactly_what_an_unbroken_run_writes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    step = enrichment_step(jobs.STREAM_CONFIG, read_session_directory(spark, folder))
    cut = dt.datetime(2025, 6, 20, tzinfo=dt.timezone.utc)

    # Same two slices, one micro-batch each: once without a stop, once stopped between them.
    unbroken = new_run_dir(spark, "test-unbroken")
    stage_logs(spark, folder, f"{unbroken}/source", until=cut, single_file=True)
    stage_logs(spark, folder, f"{unbroken}/source", since=cut, single_file=True)
    run_stream(spark, step, f"{unbroken}/source", unbroken, files_per_trigger=1)
    close_stream(spark, step, unbroken)

    restarted = new_run_dir(spark, "test-restarted")
    stage_logs(spark, folder, f"{restarted}/source", until=cut, single_file=True)
    run_stream(spark, step, f"{restarted}/source", restarted, files_per_trigger=1)
    stage_logs(spark, folder, f"{restarted}/source", since=cut, single_file=True)
    run_stream(spark, step, f"{restarted}/source", restarted, files_per_trigger=1)
    close_stream(spark, step, restarted)

    a = outputs(spark, unbroken, "enriched").select(*ENRICHED_COLUMNS)
    b = outputs(spark, restarted, "enriched").select(*ENRICHED_COLUMNS)
    _same(b, a)
    assert b.groupBy("kafka_partition", "kafka_offset").count().where("count > 1").count() == 0


def test_rerun_of_a_batch_rewrites_the_same_version(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    step = enrichment_step(jobs.STREAM_CONFIG, read_session_directory(spark, folder))
    root = new_run_dir(spark, "test-rerun")
    stage_logs(spark, folder, f"{root}/source")
    run_stream(spark, step, f"{root}/source", root)
    first = outputs(spark, root, "enriched").toPandas()
    # Re-run batch 0 as a restart after a failure would: same committed input state, same outputs.
    raw = spark.read.parquet(f"{root}/source")
    step(spark, raw, None, f"{root}/state/v000000", f"{root}/out/000000", False)
    again = outputs(spark, root, "enriched").toPandas()
    assert len(pd.concat([first, again]).drop_duplicates()) == len(first)


def test_patches_wait_for_the_slowest_topic(spark, tmp_path):
    # Messages made up for this test: the user topic is two hours behind the others after the first day.
    def message(kind, number, event_time, **fields):
        ids = {"id": f"00000000-0000-4000-8000-{number:012d}", "userId": "00000000-0000-4000-8000-00000000000a"}
        return json.dumps({"type": kind, "processedAt": event_time, **ids, **fields})

    address = {"address": "Main Street 1", "residentCountryCode": "DE", "postalCode": "10115"}
    logs = {
        "wallet": [("2025-06-01", message("KindOfWalletEvent", 1, "2025-06-01T12:00:00Z", somethingInteresting="x"))],
        "session": [("2025-06-01", message("UserSessionCreatedEvent", 2, "2025-06-01T12:00:00Z", clientCountryCode="DE"))],
        "user": [("2025-06-01", message("ChangeAddressEvent", 3, "2025-06-01T09:00:00Z", **address)),
                 ("2025-06-01", message("ChangeAddressEvent", 4, "2025-06-01T10:00:00Z", **address)),
                 ("2025-06-02", message("ChangeAddressEvent", 5, "2025-06-01T11:00:00Z", **address))],
    }
    for topic, messages in logs.items():
        rows = [(0, k, dt.datetime.fromisoformat(f"{day}T13:00:00+00:00"), None, payload)
                for k, (day, payload) in enumerate(messages)]
        spark.createDataFrame(
            rows, "kafka_partition int, kafka_offset bigint, arrived_at timestamp, msg_key string, payload string"
        ).write.parquet(str(tmp_path / f"{topic}_log.parquet"))
    waiting = jobs.state_buffered_patches(spark, str(tmp_path)).collect()
    assert sorted(row["kafka_offset"] for row in waiting) == [1, 2]


def test_a_surplus_counts_rows_that_one_side_has_more_often(spark):
    ids = [f"0000000{i}-0000-0000-0000-000000000000" for i in range(4)]
    rows = lambda *which: spark.createDataFrame([(ids[i], ids[0], None, i) for i in which], "id string, user_id string, user_session_id string, n int")
    found = jobs.surplus(rows(0, 1, 1, 1, 2), rows(0, 1, 3, 3)).collect()
    assert sorted((r["side"], r["id"], r["user_id"]) for r in found) == [
        ("batch_only", ids[1], ids[0]), ("batch_only", ids[1], ids[0]), ("batch_only", ids[2], ids[0]),
        ("stream_only", ids[3], ids[0]), ("stream_only", ids[3], ids[0])]
