"""Document quality by co-training on two views.

One classifier sees only the text, its shape and its words; the other only what is known
about it: its source, language, length and the address of its page. Starting from labelled
documents, each labels the unlabelled ones it is surest of for the other, over several
rounds. Every round judges and learns from all unlabelled documents, as sums that Spark
adds up. A last regression on labelled rows kept aside calibrates and weighs the two views'
scores.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.common import limit_batches, saved, text_hash

SOURCES, LANGUAGES, HOSTS = 16, 8, 16  # hash buckets of the metadata view's names
WORDS = 128  # hash buckets of the text view's words
METADATA = ("doc_id", "text_hash", "lang", "source", "length")
PUPIL = {"text": "page", "page": "text"}  # whom each view teaches
SURE = math.log(4)  # four to one: how sure a view must be of a row that it labels for the other


def text_view(text: str) -> list[float]:
    """Shape of a text: word lengths, variety, repetition, symbols, lines. Empty texts are all zero but the first value."""
    words = text.split()
    n, chars = len(words), max(1, len(text))
    if not n:
        return [1.0] + [0.0] * 10
    return [
        0.0,
        math.log1p(n),
        sum(map(len, words)) / n / 10,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        words.count("|") / n,
        sum(map(text.count, "#$%&*|<>{}=~^")) / chars * 10,
        sum(map(text.count, ".,;:?!")) / n,
        sum(map(text.count, "0123456789")) / chars * 10,
        math.log1p(n / (text.count("\n") + 1)),
        sum(map(str.isupper, words)) / n,
    ]


def word_view(text: str) -> np.ndarray:
    """How the different words of a text spread over the hash buckets, as logarithms to one decimal; zeros without words."""
    words = set(text.lower().split())
    places = np.fromiter((zlib.crc32(word.encode("utf-8", "replace")) % WORDS for word in words), int, len(words))
    return np.log1p(np.bincount(places, minlength=WORDS) * (WORDS / max(1, len(words)))).round(1)


def text_features(docs: DataFrame) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.concatenate([text_view(t), word_view(t)]) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in METADATA), pa.array(rows, pa.list_(pa.float64()))], names=[*METADATA, "text_view"]
            )

    limit_batches(docs.sparkSession)
    known = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        text_hash(docs["text"]).alias("text_hash"),
        docs["lang"].cast("string").alias("lang"),
        docs["source"].cast("string").alias("source"),
        F.length("text").cast("long").alias("length"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )
    return known.mapInArrow(
        compute, "doc_id long, text_hash long, lang string, source string, length long, text_view array<double>"
    )


def one_of(value: Column, buckets: int) -> Column:
    """A name as zeros and a one at its hash; all zeros for null."""
    at = F.pmod(F.xxhash64(value), F.lit(buckets))
    return F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), lambda i: F.when(value.isNotNull() & (at == i), 1.0).otherwise(0.0))


def flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("double")


def page_view(url: Column) -> Column:
    """What a document's metadata says, its page's address included."""
    host = F.regexp_extract(url, r"^\w+://([^/?#]+)", 1)
    plain = F.array(
        F.coalesce(F.log1p(F.col("length").cast("double")), F.lit(0.0)),
        flag(url.isNotNull()),
        flag(url.startswith("https")),
        flag(F.contains(url, F.lit("?"))),
        flag(F.contains(host, F.lit("-"))),
        F.coalesce(F.size(F.split(host, r"\.")) / 4.0, F.lit(0.0)),
    )
    return F.concat(plain, one_of(F.col("lang"), LANGUAGES), one_of(F.col("source"), SOURCES), one_of(F.regexp_extract(host, r"^[^.]+", 0), HOSTS))


def views(docs: DataFrame, pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``text_view``, ``page_view`` and ``quality`` (null if unknown) of every document.

    ``pages`` holds ``doc_id`` and ``url``, ``labels`` holds ``doc_id`` and ``quality``. Of several
    addresses or labels of a document, the smallest counts.
    """
    address = pages.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.min("url").alias("url"))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_labelled")).agg(F.min("quality").cast("int").alias("quality"))
    rows = text_features(docs)
    joined = rows.join(address, rows["doc_id"] == address["_id"], "left").join(known, rows["doc_id"] == known["_labelled"], "left")
    return joined.select("doc_id", "text_hash", "text_view", page_view(F.col("url")).alias("page_view"), "quality")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def margin(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def moments(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """What Newton's method needs of some rows; adds up over parts of the rows.

    The second derivatives of the logistic loss, then a column with its first derivatives
    and one whose last value is the number of rows.
    """
    p = sigmoid(margin(x, w))
    x = np.column_stack([x, np.ones(len(x))])
    return x.T @ np.column_stack([x * (p * (1 - p))[:, None], p - y, np.ones(len(x))])


def newton_step(w: np.ndarray, sums: np.ndarray, penalty: float) -> np.ndarray:
    return w - np.linalg.solve(sums[:, :-2] + penalty * np.eye(len(w)), sums[:, -2] + penalty * w)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 15) -> np.ndarray:
    """Weights of a logistic regression (the last is the constant), by Newton's method."""
    w = np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        w = newton_step(w, moments(x, y, w), penalty)
    return w


@dataclass
class QualityModel:
    text_weights: list[float]
    page_weights: list[float]
    combined: list[float]

    def score(self, rows: DataFrame) -> DataFrame:
        """``doc_id``, ``text_hash``, ``score`` (0 to 1), and the two views' own margins."""
        rows = rows.select(
            "doc_id",
            "text_hash",
            linear(F.col("text_view"), self.text_weights).alias("text_margin"),
            linear(F.col("page_view"), self.page_weights).alias("page_margin"),
        )
        a, b, c = self.combined
        both = F.col("text_margin") * a + F.col("page_margin") * b + c
        return rows.withColumn("score", 1 / (1 + F.exp(-both)))


def linear(x: Column, weights: list[float]) -> Column:
    products = F.zip_with(x, F.array(*map(F.lit, weights[:-1])), lambda a, b: a * b)
    return F.aggregate(products, F.lit(float(weights[-1])), lambda total, v: total + v)


@dataclass(frozen=True)
class Lesson:
    """A view's weights in one round, and the margins up to which a row is surely poor and from which it is surely good."""

    weights: np.ndarray
    poor: float
    good: float


def taught(data: dict[str, np.ndarray], lessons: list[dict[str, Lesson]]) -> dict[str, np.ndarray]:
    """The label each view was given for every row by the other: 1, 0, or -1 for none yet. The first one given stays."""
    given = {view: np.full(len(x), -1) for view, x in data.items()}
    for lesson in lessons:
        for teacher, pupil in PUPIL.items():
            sure = margin(data[teacher], lesson[teacher].weights)
            told = np.where(sure <= lesson[teacher].poor, 0, np.where(sure >= lesson[teacher].good, 1, -1))
            given[pupil] = np.where(given[pupil] < 0, told, given[pupil])
    return given


def view_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield {v: batch[f"{v}_view"].flatten().to_numpy().reshape(batch.num_rows, -1) for v in PUPIL}


def next_lesson(unknown: DataFrame, weights: dict[str, np.ndarray], lessons: list[dict[str, Lesson]], share: float, usual: float = 0.0) -> dict[str, Lesson]:
    """Where each view draws its lines: the outer ``share`` of the rows its pupil has no label for, half at either end.

    Of these, only rows with a margin of at least ``SURE`` are called poor or good, and only if what is known of the
    row itself is as clear: the margin must lie as far from ``usual``, the log odds of good among labelled rows. A view
    that knows nothing so teaches nothing, even where most rows are good. Rows with equal margins go together.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in view_batches(batches):
            given = taught(data, lessons)
            margins = [pa.array(margin(data[v], weights[v]), mask=given[PUPIL[v]] >= 0) for v in PUPIL]
            yield pa.RecordBatch.from_arrays(margins, names=list(PUPIL))

    margins = unknown.mapInArrow(compute, ", ".join(f"{v} double" for v in PUPIL))
    ends = margins.agg(*[F.percentile_approx(v, [share / 2, 1 - share / 2], 10_000).alias(v) for v in PUPIL]).first()
    lines = {v: ends[v] or (0.0, 0.0) for v in PUPIL}
    return {
        v: Lesson(weights[v], min(low, -SURE, usual - SURE), max(high, SURE, usual + SURE)) for v, (low, high) in lines.items()
    }


def taught_moments(unknown: DataFrame, weights: dict[str, np.ndarray], lessons: list[dict[str, Lesson]]) -> dict[str, np.ndarray]:
    """``moments`` of each view over all rows it was given a label for. Only the sums reach the driver, of one size for any input."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {v: np.zeros((len(w), len(w) + 2)) for v, w in weights.items()}
        for data in view_batches(batches):
            for v, label in taught(data, lessons).items():
                sums[v] += moments(data[v][label >= 0], label[label >= 0], weights[v])
        values = np.concatenate([sums[v].ravel() for v in PUPIL])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    parts = unknown.mapInArrow(compute, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = parts.toPandas().sort_values("place")["value"].to_numpy()
    shapes = {v: (len(w), len(w) + 2) for v, w in weights.items()}
    if not len(found):
        return {v: np.zeros(shape) for v, shape in shapes.items()}
    first = math.prod(shapes["text"])
    return {"text": found[:first].reshape(shapes["text"]), "page": found[first:].reshape(shapes["page"])}


def co_train(
    unknown: DataFrame, known: dict[str, np.ndarray], label: np.ndarray, rounds: int, share: float, steps: int = 4, penalty: float = 1.0
) -> dict[str, np.ndarray]:
    """The weights of both views, learned from labelled rows (``known``, ``label``) and all rows of ``unknown``.

    The rows a view was taught by the other count together at most as much as the labelled ones.
    """
    weights = {v: fit_logistic(known[v], label, penalty) for v in PUPIL}
    lessons, usual = [], math.log(label.sum() / (len(label) - label.sum()))
    for _ in range(rounds):
        lessons.append(next_lesson(unknown, weights, lessons, share, usual))
        for _ in range(steps):
            sums = taught_moments(unknown, weights, lessons)
            for v in PUPIL:
                weight = min(1.0, len(label) / max(1.0, sums[v][-1, -1]))
                weights = weights | {v: newton_step(weights[v], moments(known[v], label, weights[v]) + weight * sums[v], penalty)}
    return weights


def train(rows: DataFrame, max_labelled: int = 20_000, rounds: int = 3, share: float = 0.2, seed: int = 7) -> QualityModel:
    """Fits the model on about ``max_labelled`` labelled documents, drawn by a hash, and all documents without a label.

    ``rows`` comes from ``views``; ``quality`` is 1 for good, 0 for poor. With no good or no
    poor row to learn from, every score is one half.
    """
    labelled = rows.where("quality is not null")
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < int(max_labelled / max(1, labelled.count()) * (1 << 30))
    kept = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(5)) == 0
    drawn = labelled.where(part).select("doc_id", "text_view", "page_view", "quality", kept.alias("kept")).toPandas().sort_values("doc_id")
    label, kept_rows = drawn["quality"].to_numpy(int), drawn["kept"].to_numpy(bool)
    if len(set(label[~kept_rows])) < 2:
        kept_rows = np.zeros(len(label), bool)
    if len(set(label)) < 2:
        return QualityModel([0.0] * (12 + WORDS), [0.0] * (7 + LANGUAGES + SOURCES + HOSTS), [0.0, 0.0, 0.0])
    data = {v: np.stack(drawn[f"{v}_view"].to_numpy()).astype(float) for v in PUPIL}
    learned = {v: x[~kept_rows] for v, x in data.items()}
    weights = co_train(rows.where("quality is null"), learned, label[~kept_rows], rounds, share)
    judged = kept_rows if len(set(label[kept_rows])) == 2 else ~kept_rows
    combined = fit_logistic(np.column_stack([margin(data[v][judged], weights[v]) for v in PUPIL]), label[judged], penalty=0.1)
    return QualityModel(weights["text"].tolist(), weights["page"].tolist(), combined.tolist())


def quality_scores(docs: DataFrame, pages: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """``doc_id``, ``text_hash``, ``score``, ``text_margin`` and ``page_margin`` of every document.

    Null and empty texts are scored like others, from what is known about them; null
    metadata counts as absent. One row per input row; an empty table gives an empty result.
    """
    rows = saved(views(docs, pages, labels), "quality-views")
    return train(rows, **settings).score(rows)
