"""What the corpus operators share: written intermediate tables, ASCII folding and removal of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyweave.session import apply_required_conf, new_run_dir
from moneyweave.sources.tables import read_table

# Rows of one Arrow batch: keeps a batch of long documents within a Python worker's memory.
ARROW_ROWS = "1000"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def limit_batches(spark: SparkSession) -> None:
    apply_required_conf(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)


def texts(docs: DataFrame) -> DataFrame:
    """The id and text of each document, null texts as empty ones; other columns are left out of the scan."""
    limit_batches(docs.sparkSession)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared work area and reads it back.

    Later steps then start from files that outlive any executor, and an
    expensive step runs once however many branches read it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only. Pure ASCII texts take the faster built-in, which does the same there."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents less those listed by id and text hash (``doc_id``, ``text_hash``).

    The hash tells apart different texts that share an id. Only the narrow list
    of dropped rows moves when it is small enough for Spark to broadcast.
    """
    gone = dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_hash").alias("_gone_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (text_hash(docs["text"]) == gone["_gone_hash"])
    return docs.join(gone, same, "left_anti")


def without_repeats(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents with one row left of each of those listed (``doc_id``, ``text_hash``)."""
    again = saved(repeated.distinct(), "repeated-rows")
    if again.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(again["doc_id"]) & (text_hash(docs["text"]) == again["text_hash"])
    thinned = docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return without_rows(docs, again).unionByName(thinned)


def text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))
