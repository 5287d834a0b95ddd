"""Prepares a document table for training: filter, deduplicate, decontaminate, tokenize.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where the
folder holds the tables ``labels`` and ``benchmark`` beside ``documents``, and
returns the documents that stay, with all their columns; the last returns their
token ids. ``run`` applies them to the folder's documents, writing each stage's
result to the shared work area before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyweave.llm.byte_bpe import decode_documents, encode_documents
from moneyweave.llm.common import read_documents, saved
from moneyweave.llm.decontamination import drop_contaminated
from moneyweave.llm.exact_dedup import drop_exact_duplicates
from moneyweave.llm.queries import learning_row
from moneyweave.llm.simhash_dedup import drop_near_duplicates
from moneyweave.llm.toxicity import drop_toxic
from moneyweave.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents a model learned from the labels scores below 0.7. A third of the labels is left out, to measure it by."""
    labels = read_table(spark, folder, "labels").where(learning_row(F.col("doc_id")))
    return drop_toxic(docs, labels, threshold=0.7)


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints at most two bits apart."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and ``text``, decoded from the ids.

    The ids are written before they are decoded, so that a task runs one Python worker at a time.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = saved(encode_documents(docs, ranks), "token-ids")
    decoded = decode_documents(encoded, ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("text").cast("string").alias("text")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_duplicates),
    ("near dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
