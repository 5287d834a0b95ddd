"""Looking up the session country of late or old money outside the session state.

Two sources: the session service's table (a join), or a live service called
from the executors with bounded concurrency and a per-request timeout.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lookup_from_table(money: DataFrame, directory: DataFrame, on_missing_key: str = "null") -> DataFrame:
    """Adds ``client_country_code`` and ``found`` from the session directory, by session id.

    A null session id gives ``found`` false and a null country, or fails the job
    when ``on_missing_key="fail"``. The directory grows with the data, so the
    join strategy is left to the optimizer (broadcast only when it is small).
    """
    d = directory.select(
        F.col("session_id").alias("_sid"), F.col("client_country_code").alias("_country"), F.lit(True).alias("_hit")
    )
    # A row without a session id joins on a key of its own that matches nothing,
    # instead of gathering with all others under a null key in one partition.
    own_key = delivery_key(money.schema["user_session_id"].dataType)
    keyed = money.withColumn("_lookup_key", F.coalesce(F.col("user_session_id"), own_key))
    out = keyed.join(d, keyed["_lookup_key"] == d["_sid"], "left").drop("_lookup_key")
    found, country = F.coalesce(F.col("_hit"), F.lit(False)), F.col("_country")
    if on_missing_key == "fail":
        # Part of both output columns: a check in a column of its own would be optimized away.
        missing = F.col("user_session_id").isNull()
        found, country = (F.when(missing, missing_key_error(kind)).otherwise(c)
                          for c, kind in ((found, "boolean"), (country, "string")))
    return out.withColumn("found", found).withColumn("client_country_code", country).drop("_sid", "_country", "_hit")


def delivery_key(kind: T.DataType) -> Column:
    """A key of a row's own, as text or bytes, longer than a packed session id and unlike any written one."""
    number = F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
    return F.concat(F.lit("#no session id of "), number).cast(kind)


def missing_key_error(kind: str) -> Column:
    """An expression that fails the job when it is evaluated."""
    return F.raise_error(F.lit("lookup needs a session id")).cast(kind)


def lookup_from_service(
    money: DataFrame,
    client_factory: Callable[[], Callable[[str], str | None]],
    timeout_seconds: float = 1.0,
    max_in_flight: int = 100,
    on_missing_key: str = "null",
) -> DataFrame:
    """Adds ``client_country_code`` and ``found`` by calling a service for each row.

    ``client_factory`` is a picklable function that builds, once per task, a
    client mapping a session id to a country (None when unknown). At most
    ``max_in_flight`` requests run at once per task; a request slower than
    ``timeout_seconds`` or a service error fails the job. No retries, no cache.
    Rows keep their order within each task. Retried tasks repeat their calls,
    so the service must be read-only.
    """
    schema = T.StructType(
        money.schema.fields
        + [T.StructField("client_country_code", T.StringType()), T.StructField("found", T.BooleanType())]
    )

    # The task function refers only to the standard library and pandas, so executors
    # need nothing of this package to run it.
    def call_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        pool = cf.ThreadPoolExecutor(max_workers=max_in_flight)
        try:
            for batch in batches:
                ids = batch["user_session_id"].tolist()
                answers: list[str | None] = [None] * len(ids)
                calls = []
                for i, sid in enumerate(ids):
                    if sid is None or (isinstance(sid, float) and pd.isna(sid)):
                        if on_missing_key == "fail":
                            raise ValueError("lookup needs a session id")
                        continue
                    calls.append((i, sid))
                # Windows of at most max_in_flight requests, all started together,
                # so each one's deadline is the window start plus the timeout.
                for start in range(0, len(calls), max_in_flight):
                    window = calls[start:start + max_in_flight]
                    began = time.monotonic()
                    futures = [(i, pool.submit(client, sid)) for i, sid in window]
                    for i, fut in futures:
                        left = max(0.0, began + timeout_seconds - time.monotonic())
                        try:
                            answers[i] = fut.result(timeout=left)
                        except cf.TimeoutError as exc:
                            raise TimeoutError(f"session lookup timed out after {timeout_seconds}s") from exc
                out = batch.copy()
                out["client_country_code"] = answers
                out["found"] = [a is not None for a in answers]
                yield out
        finally:
            # A request that hangs must not hold up the failure it caused.
            pool.shutdown(wait=False, cancel_futures=True)

    return money.mapInPandas(call_batches, schema)
