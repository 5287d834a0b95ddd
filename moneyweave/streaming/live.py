"""The enrichment as one Structured Streaming query with Spark's own state.

The query takes any stream of broker records, keeps its state in the query's checkpoint and
writes each enriched row once to a file sink. Its root folder holds ``checkpoint`` and the
sink, ``enriched``; a query started again on the same root carries on where the last one ended.

The watermark is the smallest, over the three topics, of the greatest event time of valid
messages in earlier micro-batches, minus the delay. Old and late money is looked up in a
table or a live service on its way between the stages.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.streaming import StreamingQuery

from moneyweave.functions.payload import decode, decoded_valid
from moneyweave.operators.lookup import lookup_from_service, lookup_from_table
from moneyweave.operators.selection import MONEY_TYPES, PROFILE_CHANGE_TYPES, SESSION_START_TYPE
from moneyweave.plans.delivery import assemble, encode_json
from moneyweave.plans.enrichment import ENRICHED_COLUMNS, Settings
from moneyweave.sources.tables import TOPICS
from moneyweave.streaming import stages
from moneyweave.streaming.stages import (
    EVENT,
    MONEY,
    PATCH,
    PROFILED,
    START,
    DropRepeats,
    HandleOnce,
    JoinProfiles,
    JoinSessions,
)

# The stages travel by value: the Python workers that run them need nothing of this package.
cloudpickle.register_pickle_by_value(stages)

# Topic names at the broker and the log each one fills.
BROKER_TOPICS = {"wallet-events": "wallet", "user-events": "user", "user-session-events": "session"}
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.encodingFormat": "avro",  # fields can be added to the state later
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",  # the watermark moves with the next records
}
OFFSETS_PER_BLOCK = 1_000_000
QUARANTINED = "topic string, kafka_partition int, kafka_offset bigint, payload string, error string, arrived_us bigint"
LOG = "topic string, kafka_partition int, kafka_offset bigint, arrived_at timestamp, payload string"
END_OF_TIME = dt.datetime(9998, 1, 1, tzinfo=dt.timezone.utc)
Lookup = Callable[[DataFrame], DataFrame]


def from_broker(records: DataFrame) -> DataFrame:
    """Broker records (``topic``, ``partition``, ``offset``, ``timestamp``, ``value``) as log rows."""
    names = F.create_map(*[F.lit(name) for pair in BROKER_TOPICS.items() for name in pair])
    return records.select(
        F.try_element_at(names, "topic").alias("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def shard(*columns: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(shards)).cast("int")


def events(log: DataFrame, delay_seconds: int) -> DataFrame:
    """Valid messages of all topics in the shape of the stages. All of them, of any type, move the watermark."""
    kinds = {"wallet": (MONEY_TYPES, MONEY), "user": (PROFILE_CHANGE_TYPES, PATCH), "session": ((SESSION_START_TYPE,), START)}
    own_names = {
        "session": {"id": "session_id", "country": "client_country_code"},
        "wallet": {"session_id": "user_session_id"},
        "user": {"country": "resident_country_code"},
    }
    rows = None
    for topic in TOPICS:
        types, kind = kinds[topic]
        valid = decoded_valid(log.where(F.col("topic") == topic), topic)
        valid = valid.withColumn("_time", F.col("processed_at")).withWatermark("_time", f"{delay_seconds} seconds")
        made = {
            "kind": F.when(F.col("type").isin(*types), F.lit(kind)).otherwise(F.lit("other")),
            "topic": F.lit(topic),
            "arrived_us": F.unix_micros("arrived_at"),
            "event_ms": F.unix_millis("processed_at"),
        }
        columns = []
        for field in EVENT.split(", "):
            name, kind_of = field.split(" ")
            source = own_names[topic].get(name, name)
            known = made.get(name, F.col(source) if source in valid.columns else F.lit(None))
            columns.append(known.cast(kind_of).alias(name))
        rows = valid.select(*columns) if rows is None else rows.unionByName(valid.select(*columns))
    return rows


def looked_up(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Rows with route 'lookup' take the country the lookup gives; for all others it is asked nothing."""
    asked = rows.withColumn("user_session_id", F.when(F.col("route") == "lookup", F.col("session_id")))
    answered = lookup(asked)
    country = F.when(F.col("route") == "lookup", F.col("client_country_code")).otherwise(F.col("country"))
    return answered.withColumn("country", country).select(*rows.columns)


def by_offset(rows: DataFrame) -> GroupedData:
    """Rows grouped by topic partition and block of offsets, so that one partition's history is many small states."""
    block = F.floor(F.col("kafka_offset") / OFFSETS_PER_BLOCK)
    return rows.withColumn("block", block).groupBy("topic", "kafka_partition", "block")


def quarantined_stream(log: DataFrame) -> DataFrame:
    """The invalid messages of a stream of log rows, each once, with their first failing check."""
    columns = ["topic", "kafka_partition", "kafka_offset", "arrived_at", "payload", "error"]
    rows = None
    for topic in TOPICS:
        found = decode(log.where(F.col("topic") == topic), topic).where(F.col("error").isNotNull()).select(*columns)
        rows = found if rows is None else rows.unionByName(found)
    plain = rows.withColumn("arrived_us", F.unix_micros("arrived_at")).drop("arrived_at")
    once = by_offset(plain).transformWithState(HandleOnce(), QUARANTINED, "Append", "None")
    return once.withColumn("arrived_at", F.timestamp_micros("arrived_us")).select(*columns)


def enriched_stream(log: DataFrame, lookup: Lookup, settings: Settings = Settings(), shards: int = 64,
                    only_late: bool = False) -> DataFrame:
    """The enriched rows of a stream of log rows, with ``late_at`` (the watermark late money met, else null).

    With ``only_late``, money that is on time goes no further than the stage that finds it so, and
    ``first_occurrence`` counts late money alone.
    """
    once = by_offset(events(log, settings.delay_seconds)).transformWithState(
        HandleOnce((MONEY, START, PATCH)), EVENT, "Append", "EventTime"
    )
    distinct = once.withColumn("shard", shard("user_id", "id", shards=shards)).groupBy("shard").transformWithState(
        DropRepeats(settings.dedup_ttl_seconds * 1000), EVENT, "Append", "EventTime"
    )
    if only_late:  # late money meets no session start
        distinct = distinct.where((F.col("kind") == PATCH) | F.col("late_at_ms").isNotNull())
    held = (F.col("kind") == START) | (
        (F.col("kind") == MONEY) & F.col("session_id").isNotNull() & ~F.col("is_old_money_event") & F.col("late_at_ms").isNull()
    )
    session = F.when(F.col("kind") == START, F.col("id")).otherwise(F.col("session_id"))
    passing = F.concat(F.lit("#"), shard("user_id", shards=shards).cast("string"))
    joined = distinct.withColumn("session", F.when(held, session).otherwise(passing)).groupBy("session").transformWithState(
        JoinSessions(settings.session_ttl_seconds * 1000), EVENT, "Append", "EventTime"
    )
    by_user = looked_up(joined, lookup).withColumn("shard", shard("user_id", shards=4 * shards)).groupBy("shard")
    profiled = by_user.transformWithState(
        JoinProfiles(), PROFILED, "Append", "EventTime"
    )
    renamed = {
        "arrived_at": F.timestamp_micros("arrived_us"), "processed_at": F.timestamp_millis("event_ms"),
        "user_session_id": F.col("session_id"), "client_country_code": F.col("country"),
    }
    return profiled.select(
        *[renamed.get(name, F.col(name)).alias(name) for name in ENRICHED_COLUMNS],
        F.timestamp_millis("late_at_ms").alias("late_at"),
    )


def table_lookup(directory: DataFrame) -> Lookup:
    return lambda rows: lookup_from_table(rows, directory)


def service_lookup(client_factory: Callable, timeout_seconds: float = 1.0, max_in_flight: int = 100) -> Lookup:
    """Asks a live service. An error or a request slower than the timeout fails the query, which can be started again."""
    return lambda rows: lookup_from_service(rows, client_factory, timeout_seconds, max_in_flight)


def start(result: DataFrame, root: str, name: str = "enriched", form: str = "parquet", every: str | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Starts a query that runs until it is stopped and writes to the sink ``name`` under ``root``.

    A micro-batch starts as soon as records are there, or at most once in ``every`` (such as '10 seconds').
    Each stage runs one Python worker per state partition, so by default these are as many as the shuffle
    partitions, but no more than the cores. Their number is fixed with the first micro-batch.
    """
    spark = result.sparkSession
    shuffles, cores = int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    settings = {**STREAM_CONF, "spark.sql.shuffle.partitions": str(state_partitions or min(shuffles, cores))}
    before = {key: spark.conf.get(key, None) for key in settings}
    writer = result.writeStream.format(form).option("path", f"{root}/{name}")
    writer = writer.option("checkpointLocation", f"{root}/checkpoint-{name}").trigger(processingTime=every or "0 seconds")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()  # the query keeps the settings it starts with
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_service(records: DataFrame, client_factory: Callable, root: str, every: str | None = None) -> list[StreamingQuery]:
    """Runs the enrichment over broker records until it is stopped; two queries share the records.

    ``messages`` under ``root`` gets one JSON message per enriched row, ``quarantine`` the invalid records.
    Old and late money is answered by the session service that ``client_factory`` connects to. Each query
    keeps its place in a checkpoint: called again on the same root, the service resumes, and a record read
    again has no effect. A broker that takes the messages instead of files may get some twice after a failure.
    """
    log = from_broker(records)
    messages = encode_json(assemble(enriched_stream(log, service_lookup(client_factory)))).select("value")
    return [
        start(messages, root, "messages", "text", every),
        start(quarantined_stream(log), root, "quarantine", "parquet", every),
    ]


def closing_messages(spark: SparkSession, number: int = 0, at: dt.datetime = END_OF_TIME) -> DataFrame:
    """One message per topic that carries no data but moves the watermark to ``at``, as log rows.

    The watermark moves after the micro-batch that reads them. So two in a row (``number`` 0 and 1) end a
    stream: the second meets the new watermark, and everything still waiting is handled.
    """
    head = {"id": "00000000-0000-0000-0000-000000000000", "userId": "00000000-0000-0000-0000-000000000000",
            "processedAt": f"{at:%Y-%m-%dT%H:%M:%S}Z"}
    bodies = {
        "wallet": {"type": "KindOfWalletEvent", "somethingInteresting": ""},
        "user": {"type": "OtherUserEvent", "somethingUtil": ""},
        "session": {"type": "UserSessionClosedEvent", "reason": ""},
    }
    rows = [(topic, -1, number, at, json.dumps({**head, **body})) for topic, body in bodies.items()]
    return spark.createDataFrame(rows, LOG)
