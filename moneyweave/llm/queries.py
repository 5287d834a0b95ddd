"""The corpus jobs: each applies one operator to its whole table in a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyweave.llm import language, quality, toxicity
from moneyweave.llm.byte_bpe import decode_documents, encode_documents
from moneyweave.llm.clustering import centroid_clusters
from moneyweave.llm.common import read_documents
from moneyweave.llm.decontamination import benchmark_matches
from moneyweave.llm.exact_dedup import exact_duplicates
from moneyweave.llm.fertility import COUNTS, MEASURES, fertility_rules, read_vocabularies
from moneyweave.llm.fill_in_middle import fill_in_middle, restored
from moneyweave.llm.licenses import license_scan
from moneyweave.llm.privacy import KINDS, private_spans
from moneyweave.llm.simhash_dedup import near_duplicates
from moneyweave.llm.token_store import read_token_files, write_token_files
from moneyweave.session import new_run_dir
from moneyweave.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and how much of it is there."""
    found = benchmark_matches(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "first_word", "similarity")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id."""
    found = exact_duplicates(read_documents(spark, folder), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document: three-word shingles, two bits apart at most."""
    found = near_duplicates(read_documents(spark, folder), shingle_words=3, max_distance=2)
    return found.select("doc_id", "fingerprint", "component_id")


def learning_row(doc_id: Column) -> Column:
    """True for two documents in three, told by the checksum of the id; the others measure what was learned."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) != 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be labelled toxic, by a model that has not seen a third of the labels."""
    docs = read_documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(learning_row(F.col("doc_id")))
    scores = toxicity.train(docs, labels).score(docs)
    return scores.select(
        "doc_id", held_out(), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def held_out() -> Column:
    return F.coalesce(~learning_row(F.col("doc_id")), F.lit(False)).alias("held_out")


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that has learned from two documents in three."""
    docs = read_documents(spark, folder)
    model = language.train(docs.where(learning_row(F.col("doc_id"))))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def token_file_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token files of all documents and reports each document's place and checksum as read back."""
    definition = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_dir(spark, "token-files")
    write_token_files(read_documents(spark, folder), definition, path, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document names, with the places of three fixed phrases."""
    found = license_scan(read_documents(spark, folder))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document, and of the terms that give it away."""
    found = private_spans(read_documents(spark, folder))
    counts = [span_count("base", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
        joined_spans(F.concat("base", "terms")).alias("spans"),
    )


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document; addresses of pages name the document they show by its number."""
    pages = read_table(spark, folder, "pages").select(
        F.expr("try_cast(regexp_extract(url, '^[^?#]*/([0-9]+)', 1) as bigint)").alias("doc_id"), "url"
    )
    labels = read_table(spark, folder, "labels").where(learning_row(F.col("doc_id")))
    scores = quality.quality_scores(read_documents(spark, folder), pages, labels)
    return scores.select("doc_id", held_out(), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which documents pass the quality rules, with the counts and tokenizer measures behind the verdict."""
    vocabularies = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = fertility_rules(
        read_documents(spark, folder),
        read_vocabularies(f"{vocabularies}/piece_bpe_32k.model", f"{vocabularies}/byte_bpe_multi_50k.tiktoken"),
    )
    return found.select("doc_id", *COUNTS, "base_failed", "kept", *MEASURES)


def fill_in_middle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The form and part lengths of each rearranged document, with digests of the output and of the text rebuilt from it."""
    found = fill_in_middle(read_documents(spark, folder))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding among 40, after five rounds, with a digest of the cluster's centroid."""
    found = centroid_clusters(read_table(spark, folder, "embeddings"), clusters=40, rounds=5)
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
