"""Validation and decoding of payloads, on small messages built here.

All ids, users and texts below are made up for the tests.
"""

import datetime as dt
import decimal

import pytest

from moneyweave.functions.payload import decode

U1 = "11111111-2222-3333-4444-555555555555"
U2 = "AAAAAAAA-BBBB-CCCC-DDDD-EEEEEEEEEEEE"
S1 = "99999999-8888-7777-6666-555555555555"


def payment(**over):
    base = {
        "type": '"PaymentEvent"', "id": f'"{U1}"', "userId": f'"{U2}"', "processedAt": '"2025-06-01T10:00:00.123Z"',
        "userSessionId": f'"{S1}"', "amount": "12.5", "currency": '"EUR"', "openingBalance": "100",
        "closingBalance": "87.5", "moneyType": '"FEE"', "paymentRelatedThing": '"ref"', "isOldMoneyEvent": "false",
    }
    base.update(over)
    return "{" + ", ".join(f'"{k}": {v}' for k, v in base.items() if v is not None) + "}"


def classify_one(spark, payload, topic="wallet"):
    df = spark.createDataFrame([(0, 1, dt.datetime(2025, 6, 1), None, payload)],
                               "kafka_partition int, kafka_offset bigint, arrived_at timestamp, msg_key string, payload string")
    return decode(df, topic).collect()[0]


CASES = [
    (payment(), None),
    (None, "tombstone"),
    (payment()[:-10], "bad_json"),
    (payment() + " trailing", "bad_json"),
    ("[1, 2]", "bad_json"),
    (payment(type='"paymentevent"'), "unknown_type"),
    (payment(type=None), "unknown_type"),
    (payment(type="7"), "unknown_type"),
    (payment(amount=None), "missing_field"),
    (payment(currency="null"), "missing_field"),
    (payment(amount='"12.5"'), "wrong_type"),
    (payment(isOldMoneyEvent='"true"'), "wrong_type"),
    (payment(moneyType="3"), "wrong_type"),
    (payment(userSessionId="5"), "wrong_type"),
    (payment(processedAt="true"), "wrong_type"),
    (payment(id='"not-a-uuid"'), "bad_uuid"),
    (payment(userSessionId='" ' + S1 + '"'), "bad_uuid"),
    (payment(processedAt='"2025-06-01 10:00:00"'), "bad_time"),
    (payment(processedAt='"yesterday"'), "bad_time"),
    (payment(processedAt='"2025-13-01T10:00:00Z"'), "bad_time"),
    (payment(processedAt="1.5"), "bad_time"),
    (payment(userSessionId=None), None),
    (payment(userSessionId="null"), None),
    (payment(schemaVersion="2"), None),
]


@pytest.mark.parametrize("payload,expected", CASES)
def test_first_failing_check(spark, payload, expected):
    assert classify_one(spark, payload)["error"] == expected


def test_decoded_values(spark):
    row = classify_one(spark, payment(processedAt='"2025-06-01T15:30:00.123456+05:30"', currency='"\\u20ac"'))
    assert row["error"] is None
    assert row["id"] == U1.lower() and row["user_id"] == U2.lower()
    assert row["processed_at"] == dt.datetime(2025, 6, 1, 10, 0, 0, 123000)
    assert row["amount"] == decimal.Decimal("12.5") and row["opening_balance"] == decimal.Decimal("100")
    assert row["currency"] == "€"
    assert row["is_old_money_event"] is False
    assert row["transaction_related_thing"] is None


def test_epoch_millis_and_iso_give_one_instant(spark):
    iso = classify_one(spark, payment(processedAt='"2025-06-01T10:00:00.123Z"'))["processed_at"]
    ms = classify_one(spark, payment(processedAt="1748772000123"))["processed_at"]
    assert iso == ms


def test_variant_fields_of_other_variants_are_null(spark):
    row = classify_one(spark, '{"type": "KindOfWalletEvent", "id": "%s", "userId": "%s", '
                              '"processedAt": "2025-06-01T10:00:00Z", "somethingInteresting": "x", "amount": 3}' % (U1, U2))
    assert row["error"] is None and row["amount"] is None and row["something_interesting"] == "x"


def test_user_text_kept_verbatim(spark):
    row = classify_one(spark, '{"type": "ChangeBirthDateEvent", "id": "%s", "userId": "%s", '
                              '"processedAt": "2025-06-01T10:00:00Z", "birthYear": " 1984 ", "birthCityPlace": "Mal\\u00e1ga"}'
                       % (U1, U2), topic="user")
    assert row["birth_year"] == " 1984 " and row["birth_city_place"] == "Malága"


def test_session_id_is_the_event_id(spark):
    row = classify_one(spark, '{"type": "UserSessionCreatedEvent", "id": "%s", "userId": "%s", '
                              '"processedAt": "2025-06-01T10:00:00Z", "clientCountryCode": "es"}' % (S1, U1), topic="session")
    assert row["session_id"] == S1 and row["client_country_code"] == "es"
