"""Runs cut by arrival time against the whole-history jobs."""

import datetime as dt
import os
import threading

import pytest

from moneyweave.plans import money
from moneyweave.plans.enrichment import enrich_transactions
from moneyweave.plans.incremental import enrich_incremental_batches
from moneyweave.plans.profile_table import merge_profile_batch, merge_profile_updates
from moneyweave.plans.inputs import patches
from moneyweave.session import new_run_dir
from moneyweave.streaming.runner import run_overlapping
from moneyweave.testing import multiset_diff

UTC = dt.timezone.utc
CUTS = [dt.datetime(2025, 6, 8, tzinfo=UTC), dt.datetime(2025, 6, 20, tzinfo=UTC)]


def test_merged_profile_table_equals_snapshot(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    merged = merge_profile_updates(spark, folder, cuts=CUTS).toPandas()
    snapshot = money.profile_snapshot(spark, folder).toPandas()
    a, b = multiset_diff(merged, snapshot, list(snapshot.columns))
    assert not a and not b


def test_merging_a_batch_twice_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    table = f"{new_run_dir(spark, 'test-profiles')}/profiles"
    p = patches(spark, folder)
    merge_profile_batch(spark, table, p)
    once = spark.read.parquet(table).toPandas()
    merge_profile_batch(spark, table, p)
    twice = spark.read.parquet(table).toPandas()
    cols = [c for c in once.columns if c != "bucket"]
    a, b = multiset_diff(once, twice, cols)
    assert not a and not b


def test_runs_emit_the_same_deliveries_and_routes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    runs = enrich_incremental_batches(spark, folder, cuts=CUTS).select(
        "kafka_partition", "kafka_offset", "route", "client_country_code").toPandas()
    whole = enrich_transactions(spark, folder).select(
        "kafka_partition", "kafka_offset", "route", "client_country_code").toPandas()
    a, b = multiset_diff(runs, whole, list(whole.columns))
    assert not a and not b


def test_a_run_begins_while_the_one_before_is_in_its_later_stages():
    second_began, done = threading.Event(), []

    def run(number):
        if number == 1:
            second_began.set()
        done.append((number, 0))
        yield
        assert second_began.wait(30)
        done.append((number, 1))

    run_overlapping([run(k) for k in range(4)], 2)
    assert [k for k, stage in done if stage == 0] == [k for k, stage in done if stage == 1] == [0, 1, 2, 3]


def test_an_error_stops_the_runs_that_follow():
    finished = []

    def run(number):
        yield
        if number == 1:
            raise ValueError("run 1 failed")
        finished.append(number)

    with pytest.raises(ValueError, match="run 1 failed"):
        run_overlapping([run(k) for k in range(4)], 2)
    assert finished == [0]
