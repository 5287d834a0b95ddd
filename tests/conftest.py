import datetime as dt
import json
import os
import random
import sys
import uuid

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from moneyweave.session import build_session

    session = build_session("local[*]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def made_up(spark):
    """A folder of logs over five days: late, repeated, re-landed and invalid messages; all ids and values are made up."""
    pick = random.Random(4)
    new_id = lambda: str(uuid.UUID(int=pick.getrandbits(128)))
    users, sessions = [new_id() for _ in range(4)], [new_id() for _ in range(12)]
    start = dt.datetime(2025, 6, 1, 6)
    logs = {topic: [] for topic in ("wallet", "user", "session")}

    def send(topic, at, body, delay=1.0):
        stamp = (at + dt.timedelta(seconds=delay)).replace(tzinfo=dt.timezone.utc)
        payload = json.dumps({"id": new_id(), "userId": pick.choice(users), "processedAt": f"{at.isoformat(timespec='milliseconds')}Z", **body})
        logs[topic].append((0, len(logs[topic]), stamp, None, payload))

    for i in range(140):
        at = start + dt.timedelta(minutes=50 * i, milliseconds=pick.randrange(1000))
        delay = pick.choice([0.5, 1, 1, 3, 40_000, 90_000])
        money = {"type": "PaymentEvent", "userSessionId": pick.choice([*sessions, None]), "amount": i, "currency": "EUR",
                 "openingBalance": 1, "closingBalance": 2.5, "moneyType": pick.choice("AB"), "isOldMoneyEvent": i % 11 == 0,
                 "paymentRelatedThing": ""}
        send("wallet", at, money, delay)
        if i % 9 == 0:  # delivered again, soon and much later
            _, _, arrived, _, payload = logs["wallet"][-1]
            logs["wallet"] += [(0, len(logs["wallet"]) + k, arrived + gap, None, payload)
                               for k, gap in enumerate([dt.timedelta(seconds=30), dt.timedelta(hours=20)])]
        if i % 5 == 0:
            send("session", at, {"type": "UserSessionCreatedEvent", "id": pick.choice(sessions), "clientCountryCode": pick.choice(["NL", "nl", "DE"])}, delay)
        if i % 4 == 0:
            send("user", at, {"type": "ChangeBirthDateEvent", "birthYear": str(1950 + i), "birthCityPlace": ""}, delay)
        if i % 7 == 0:
            send("user", at, {"type": "ChangeAddressEvent", "address": "", "residentCountryCode": f"C{i}", "postalCode": ""}, 2)
    logs["wallet"].append((0, len(logs["wallet"]), dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc), None, "{broken"))
    from moneyweave.session import new_run_dir
    from moneyweave.sources.tables import LOG_TABLE

    folder = new_run_dir(spark, "made-up-logs")
    for topic, rows in logs.items():
        table = spark.createDataFrame(rows + rows[:3], "kafka_partition int, kafka_offset bigint, arrived_at timestamp, msg_key string, payload string")
        table.write.parquet(f"{folder}/{LOG_TABLE[topic]}.parquet")
    known = [(s, "XX", start) for s in sessions[::2]]
    spark.createDataFrame(known, "session_id string, client_country_code string, created_at timestamp").write.parquet(f"{folder}/session_directory.parquet")
    return folder
