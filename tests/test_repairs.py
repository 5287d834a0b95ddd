"""Odd messages, missing keys, hung services, ties between merges and emptied days. All payloads are made up."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from moneyweave.functions.payload import decode
from moneyweave.operators.lookup import lookup_from_service, lookup_from_table
from moneyweave.operators.profiles import profile_snapshot
from moneyweave.plans.profile_table import merge_profile_batch
from moneyweave.operators.profiles import current_profiles

UUID = "00000000-0000-0000-0000-00000000000{}"
RAW = "topic string, kafka_partition int, kafka_offset bigint, arrived_at timestamp, payload string"


def payment(**changes):
    event = {
        "type": "PaymentEvent", "id": UUID.format(1), "userId": UUID.format(2), "processedAt": "2025-06-01T10:00:00Z",
        "amount": 1.5, "currency": "EUR", "openingBalance": 1, "closingBalance": 2, "moneyType": "x",
        "paymentRelatedThing": "y", "isOldMoneyEvent": False,
    }
    return json.dumps(event | changes)


def test_odd_messages_get_an_error_and_never_stop_the_job(spark):
    good = payment()
    cases = [
        (good, None),
        (f"  {good}\n", None),
        (payment(processedAt=1748772000123), None),
        (good + good, "bad_json"),
        (good + "}", "bad_json"),
        (good + "," + good, "bad_json"),
        (good + ",0," + good, "bad_json"),
        ("[" + good + "]", "bad_json"),
        (good[:-5], "bad_json"),
        (payment(processedAt=1748772000123456789), "bad_time"),
        (payment(amount=10**33), "wrong_type"),
        (payment(closingBalance=1e40), "wrong_type"),
        (None, "tombstone"),
    ]
    rows = [("wallet", 0, i, dt.datetime(2025, 6, 1), payload) for i, (payload, _) in enumerate(cases)]
    found = {r["kafka_offset"]: r for r in decode(spark.createDataFrame(rows, RAW), "wallet").collect()}
    assert [found[i]["error"] for i in range(len(cases))] == [error for _, error in cases]
    assert all(found[i]["amount"] is not None for i, (_, error) in enumerate(cases) if error is None)


def test_lookup_fails_on_a_missing_key_when_asked_to(spark):
    money = spark.createDataFrame([(0, 1, "s1"), (0, 2, None)], "kafka_partition int, kafka_offset bigint, user_session_id string")
    directory = spark.createDataFrame([("s1", "DE")], "session_id string, client_country_code string")
    rows = lookup_from_table(money, directory).collect()
    assert {(r["user_session_id"], r["client_country_code"], r["found"]) for r in rows} == {("s1", "DE", True), (None, None, False)}
    for column in ("found", "client_country_code"):
        with pytest.raises(Exception, match="needs a session id"):
            lookup_from_table(money, directory, on_missing_key="fail").select(column).collect()


def test_a_hung_service_fails_the_job_soon(spark):
    rows = spark.createDataFrame([("s1",)], "user_session_id string").coalesce(1)
    lookup_from_service(rows, lambda: lambda sid: "DE").collect()  # starts the Python worker
    began = time.monotonic()
    with pytest.raises(Exception, match="timed out"):
        lookup_from_service(rows, lambda: lambda sid: time.sleep(20), timeout_seconds=0.5).collect()
    assert time.monotonic() - began < 10


def test_ties_across_batches_equal_the_snapshot(spark, tmp_path):
    at = dt.datetime(2025, 6, 1, 10)
    ddl = "kafka_partition int, kafka_offset bigint, arrived_at timestamp, id string, user_id string, processed_at timestamp, birth_year string, resident_country_code string"
    patches = spark.createDataFrame(
        [(0, 1, at, "a", "u", at, "1970", None), (0, 2, at, "b", "u", at, "1980", None), (0, 3, at, "a", "u", at, None, "DE"), (0, 4, at, "a", "v", at, None, "")],
        ddl,
    )
    expected = sorted(map(tuple, profile_snapshot(patches).collect()))
    for name, order in (("up", (1, 2, 3, 4)), ("down", (4, 3, 2, 1, 2))):
        table = str(tmp_path / name)
        for offset in order:
            merge_profile_batch(spark, table, patches.where(F.col("kafka_offset") == offset))
        assert sorted(map(tuple, current_profiles(spark.read.parquet(table)).collect())) == expected
    assert expected[0][1] == "1980"
