"""User profiles folded from sparse patches, and profile lookups as of a time.

A profile has two attributes, birth year and resident country. Each patch sets
one of them; per attribute the patch with the greatest (processed_at, id) wins,
and a value is never unset. Joining money to "the latest user event" would lose
the other attribute, so attributes are filled independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyweave.operators.ordered import Fill, ordered_fill, time_bucket

ATTRIBUTES = {"birth_year": "birth_year_at", "resident_country_code": "resident_country_at"}
PATCH_ORDER = ["processed_at", "id", "arrived_at", "kafka_partition", "kafka_offset"]


def profile_asof(
    money: DataFrame,
    patches: DataFrame,
    bucket_seconds: int = 3600,
    flag_first: bool = False,
) -> DataFrame:
    """Adds ``birth_year``, ``resident_country_code`` and ``has_profile`` to each money row.

    Per attribute, the value of the user's patch with the greatest (processed_at,
    id) strictly before the money's processed_at; a patch in the same millisecond
    is not seen. Money and patches are merged per user in event-time order (money
    before patches at equal times) and filled with a bucketed scan, so the
    busiest user is spread over many tasks.

    With ``flag_first`` the same scan adds ``first_occurrence``: true for the user's first row of each
    money type by processed_at, id and arrival.
    """
    money_cols = [c for c in money.columns if c not in ATTRIBUTES and c != "has_profile"]
    row_struct = F.struct(*[F.col(c) for c in money_cols])
    row_type = money.select(row_struct.alias("r")).schema["r"].dataType
    patch_rows = patches.select(
        F.col("user_id").alias("_uid"),
        F.col("processed_at").alias("_t"),
        F.lit(1).alias("_side"),
        F.col("id").alias("_id"),
        F.col("arrived_at").alias("_a"),
        F.col("kafka_partition").alias("_p"),
        F.col("kafka_offset").alias("_o"),
        F.col("birth_year").alias("_by"),
        F.col("resident_country_code").alias("_rc"),
        F.lit(None).cast("string").alias("_type"),
        F.lit(None).cast(row_type).alias("_row"),
    )
    money_rows = money.select(
        F.col("user_id").alias("_uid"),
        F.col("processed_at").alias("_t"),
        F.lit(0).alias("_side"),
        F.col("id").alias("_id"),
        F.col("arrived_at").alias("_a") if "arrived_at" in money.columns else F.lit(None).cast("timestamp").alias("_a"),
        F.col("kafka_partition").alias("_p"),
        F.col("kafka_offset").alias("_o"),
        F.lit(None).cast("string").alias("_by"),
        F.lit(None).cast("string").alias("_rc"),
        (F.col("money_type") if flag_first else F.lit(None).cast("string")).alias("_type"),
        row_struct.alias("_row"),
    )
    fills = [Fill("birth_year", "_by", "last"), Fill("resident_country_code", "_rc", "last")]
    if flag_first:
        fills.append(Fill("_earlier", "_side", "last_before", among="_type"))
    filled = ordered_fill(
        patch_rows.unionByName(money_rows),
        keys=["_uid"],
        order=["_t", "_side", "_id", "_a", "_p", "_o"],
        bucket=time_bucket(F.col("_t"), bucket_seconds),
        fills=fills,
    ).where(F.col("_side") == 0)
    return filled.select(
        "_row.*",
        "birth_year",
        "resident_country_code",
        (F.col("birth_year").isNotNull() | F.col("resident_country_code").isNotNull()).alias("has_profile"),
        *([F.col("_earlier").isNull().alias("first_occurrence")] if flag_first else []),
    )


def profile_winners(patches: DataFrame) -> DataFrame:
    """Per user and attribute the winning patch, as a struct that sorts in patch order and ends in the value."""
    picks = [
        F.max(F.when(F.col(attr).isNotNull(), F.struct(*PATCH_ORDER, F.col(attr).alias("value")))).alias(attr)
        for attr in ATTRIBUTES
    ]
    return patches.groupBy("user_id").agg(*picks)


def merge_winners(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The winners of both sides. Merging the same updates again, or in another order, changes nothing."""
    both = current.select("user_id", *ATTRIBUTES).unionByName(updates.select("user_id", *ATTRIBUTES))
    return both.groupBy("user_id").agg(*[F.max(attr).alias(attr) for attr in ATTRIBUTES])


def current_profiles(winners: DataFrame) -> DataFrame:
    """The values of the winning patches, with the time each was set."""
    columns = []
    for attr, at in ATTRIBUTES.items():
        columns += [F.col(f"{attr}.value").alias(attr), F.col(f"{attr}.processed_at").alias(at)]
    return winners.select("user_id", *columns)


def profile_snapshot(patches: DataFrame) -> DataFrame:
    """The current profile of every user with a patch, with the time each value was set."""
    return current_profiles(profile_winners(patches))


def profile_history(patches: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every version of every profile, with the range [valid_from, valid_to) in which it held.

    One version per user and distinct patch instant; a version's values are the
    winners among patches at or before that instant.
    """
    filled = ordered_fill(
        patches,
        keys=["user_id"],
        order=PATCH_ORDER,
        bucket=time_bucket(F.col("processed_at"), bucket_seconds),
        fills=[Fill("_by", "birth_year", "last"), Fill("_rc", "resident_country_code", "last")],
    )
    order = F.struct(*[F.col(c) for c in PATCH_ORDER])
    versions = filled.groupBy("user_id", "processed_at").agg(
        F.max_by(F.struct("_by", "_rc"), order).alias("_v")
    ).select(
        "user_id",
        F.col("processed_at").alias("valid_from"),
        F.col("_v._by").alias("birth_year"),
        F.col("_v._rc").alias("resident_country_code"),
        F.col("processed_at").alias("_from"),
    )
    with_next = ordered_fill(
        versions,
        keys=["user_id"],
        order=["valid_from"],
        bucket=time_bucket(F.col("valid_from"), bucket_seconds),
        fills=[Fill("valid_to", "_from", "first_after")],
    )
    return with_next.select("user_id", "valid_from", "valid_to", "birth_year", "resident_country_code")


def profile_completeness(snapshot: DataFrame) -> DataFrame:
    """Whether both attributes of each current profile are known (an empty string counts)."""
    return snapshot.select(
        "user_id", "birth_year", "resident_country_code",
        (F.col("birth_year").isNotNull() & F.col("resident_country_code").isNotNull()).alias("complete"),
    )


def profile_at_watermark(
    late_money: DataFrame,
    patches: DataFrame,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Profile seen by late money: patches that arrived before it and lie at or below its watermark.

    ``late_money`` carries ``arrived_at`` and ``watermark``. The watermark never
    falls in arrival order, so a patch becomes visible from the first late row
    whose watermark reaches its event time, and never before its own arrival.
    That point is found with a global ordered fill over watermark time; the
    visible patch with the greatest (processed_at, id) then comes from a running
    maximum per user in arrival order.
    """
    money_cols = late_money.columns
    probes = late_money.select(
        F.col("watermark").alias("_w"), F.lit(1).alias("_side"), F.col("arrived_at").alias("_arr"),
        F.lit(None).cast("string").alias("_pk"),
    )
    patch_keys = patches.select(
        F.col("processed_at").alias("_w"), F.lit(0).alias("_side"), F.lit(None).cast("timestamp").alias("_arr"),
        F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("_pk"),
    )
    # For each patch, the arrival of the first late row whose watermark reaches it.
    reach = ordered_fill(
        patch_keys.unionByName(probes).withColumn("_g", F.lit(0)),
        keys=["_g"],
        order=["_w", "_side", "_arr", "_pk"],
        bucket=time_bucket(F.col("_w"), 600),
        fills=[Fill("_reached_at", "_arr", "first")],
    ).where(F.col("_side") == 0).select("_pk", "_reached_at")

    keyed = patches.withColumn(
        "_pk", F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
    ).join(reach, "_pk", "inner").where(F.col("_reached_at").isNotNull())
    # Visible from the later of arrival (strictly after it) and the reach point (from it on).
    after_arrival = F.col("_reached_at") <= F.col("arrived_at")
    patch_rows = keyed.select(
        F.col("user_id").alias("_uid"),
        F.when(after_arrival, F.col("arrived_at")).otherwise(F.col("_reached_at")).alias("_t"),
        F.when(after_arrival, F.lit(2)).otherwise(F.lit(0)).alias("_side"),
        F.col("_pk"),
        F.when(F.col("birth_year").isNotNull(), F.struct("processed_at", "id", "birth_year")).alias("_by"),
        F.when(F.col("resident_country_code").isNotNull(),
               F.struct("processed_at", "id", "resident_country_code")).alias("_rc"),
        F.lit(None).cast(late_money.select(F.struct(*money_cols).alias("r")).schema["r"].dataType).alias("_row"),
    )
    by_type = patch_rows.schema["_by"].dataType
    rc_type = patch_rows.schema["_rc"].dataType
    money_rows = late_money.select(
        F.col("user_id").alias("_uid"), F.col("arrived_at").alias("_t"), F.lit(1).alias("_side"),
        F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("_pk"),
        F.lit(None).cast(by_type).alias("_by"), F.lit(None).cast(rc_type).alias("_rc"),
        F.struct(*money_cols).alias("_row"),
    )
    filled = ordered_fill(
        patch_rows.unionByName(money_rows),
        keys=["_uid"],
        order=["_t", "_side", "_pk"],
        bucket=time_bucket(F.col("_t"), bucket_seconds),
        fills=[Fill("_best_by", "_by", "max"), Fill("_best_rc", "_rc", "max")],
    ).where(F.col("_side") == 1)
    return filled.select(
        "_row.*",
        F.col("_best_by.birth_year").alias("birth_year"),
        F.col("_best_rc.resident_country_code").alias("resident_country_code"),
        (F.col("_best_by").isNotNull() | F.col("_best_rc").isNotNull()).alias("has_profile"),
    )
