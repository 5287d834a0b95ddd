"""Language identification from averaged hashed subword embeddings.

A text is read as overlapping runs of three and four bytes. Each run is hashed to one
of 65,536 embeddings; their average goes through a linear softmax. Embeddings and
softmax are trained together by stochastic gradient descent in numpy. A temperature
fitted on rows kept out of the training makes the scores probabilities, and a
threshold on them marks texts whose language should rather be left open.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.common import limit_batches, texts

BUCKETS_LOG2, DIMENSIONS = 16, 16
LETTER = regex.compile(r"\p{L}")
AT_ONCE = 1 << 20  # bytes whose embeddings are added up at a time
UNKNOWN = "und"
# ASCII characters other than letters all read as a space: they say nothing about the language.
AS_READ = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def subwords(data: bytes) -> np.ndarray:
    """The hashed three- and four-byte runs of a lower-cased text."""
    b = AS_READ[np.frombuffer(data, np.uint8)]
    if len(b) < 3:
        b = np.concatenate([b, np.full(3 - len(b), 32, np.uint32)])
    three = b[:-2] | b[1:-1] << 8 | b[2:] << 16
    four = three[:-1] | b[3:] << 24
    runs = np.concatenate([three * np.uint32(0x9E3779B1), four * np.uint32(0x85EBCA6B)])
    return runs >> (32 - BUCKETS_LOG2)


def profile(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The subwords of a whole text and the share of each."""
    data, counts = text.lower().encode(), np.zeros(1 << BUCKETS_LOG2, np.int64)
    for start in range(0, max(1, len(data)), AT_ONCE):
        counts += np.bincount(subwords(data[start : start + AT_ONCE + 3]), minlength=len(counts))
    runs = np.flatnonzero(counts)
    return runs, (counts[runs] / counts.sum()).astype(np.float32)


@dataclass
class LanguageModel:
    """``table`` holds each embedding already multiplied by the softmax weights: one row of logits per bucket."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def logits(self, text: str) -> np.ndarray:
        data = text.lower().encode()
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, max(1, len(data)), AT_ONCE):
            runs = subwords(data[start : start + AT_ONCE + 3])
            total += self.table[runs].sum(axis=0)
            count += len(runs)
        return total / count + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray, str]], epochs: int = 5, rate: float = 2.0, target: float = 0.98, seed: int = 7) -> LanguageModel:
    """Trains on (subwords, shares, language) rows; one row in five is kept for temperature and threshold."""
    languages = sorted({lang for _, _, lang in rows})
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (1 << BUCKETS_LOG2, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    weights += random.normal(0, 0.1, weights.shape)
    bias = np.zeros(len(languages), np.float32)
    data = [(runs, shares, languages.index(lang)) for runs, shares, lang in rows]
    order = random.permutation(len(data))
    kept, learned = order[: len(data) // 5], order[len(data) // 5 :]
    steps, step = epochs * len(learned), 0
    for _ in range(epochs):
        for i in random.permutation(learned):
            runs, share, label = data[i]
            average = share @ embeddings[runs]
            error = softmax(average @ weights + bias)
            error[label] -= 1
            pace = rate * (1 - step / steps)
            back = weights @ error
            weights -= pace * 0.1 * np.outer(average, error)
            bias -= pace * 0.01 * error
            embeddings[runs] -= pace * np.outer(share, back) * 10
            step += 1
    model = LanguageModel(languages, embeddings @ weights, bias, 1.0, 0.0)
    if len(kept):
        scores = np.array([data[i][1] @ model.table[data[i][0]] + bias for i in kept])
        truth = np.array([data[i][2] for i in kept])
        calibrate(model, scores, truth, target)
    return model


def calibrate(model: LanguageModel, scores: np.ndarray, truth: np.ndarray, target: float) -> None:
    """Sets the temperature of least log loss and the lowest threshold above which ``target`` of the rows are right."""

    def loss(t: float) -> float:
        return -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    p = softmax(scores / model.temperature)
    sure, right = p.max(axis=1), p.argmax(axis=1) == truth
    order = np.argsort(-sure)
    good = np.nonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= target)[0]
    model.threshold = float(sure[order[good[-1]]]) if len(good) else 1.0


def train(docs: DataFrame, texts_per_language: int = 1000, languages: int = 500, seed: int = 7) -> LanguageModel:
    """Fits the model on about ``texts_per_language`` texts of each of the most frequent ``languages``.

    Texts are drawn by their hash, all of a language that has no more, so a rare language is learned
    beside a common one. Whole texts count, and copies of a text count once. Only texts with a letter
    and a known language are used; without any the model knows no language and answers ``und``.
    """
    limit_batches(docs.sparkSession)
    usable = docs.where(docs["lang"].isNotNull() & docs["text"].isNotNull()).select(
        docs["lang"].cast("string").alias("lang"), docs["text"], F.xxhash64(docs["text"]).alias("h")
    )
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("h").alias("texts")).orderBy(F.desc("texts"), "lang")
    chances = {row["lang"]: texts_per_language / row["texts"] for row in sizes.limit(languages).collect()}
    no_model = LanguageModel([], np.zeros((1 << BUCKETS_LOG2, 0)), np.zeros(0), 1.0, 0.0)
    if not chances:
        return no_model
    chance = F.try_element_at(F.create_map(*[F.lit(v) for pair in chances.items() for v in pair]), "lang")
    drawn = usable.where(F.pmod(F.xxhash64("h", F.lit(seed)), F.lit(1 << 30)) < chance * (1 << 30)).dropDuplicates(["h"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array([bool(LETTER.search(text)) for text in batch["text"].to_pylist()], pa.bool_()))
            runs, shares = zip(*map(profile, batch["text"].to_pylist())) if batch.num_rows else ((), ())
            columns = [pa.array(runs, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch["h"], batch["lang"], *columns], names=["h", "lang", "runs", "shares"])

    profiles = drawn.mapInArrow(compute, "h long, lang string, runs array<int>, shares array<float>").toArrow().sort_by("h")
    rows = [
        (runs.values.to_numpy(), shares.values.to_numpy(), lang.as_py())
        for runs, shares, lang in zip(profiles["runs"], profiles["shares"], profiles["lang"])
    ]
    if not rows:
        return no_model
    return fit(rows, seed=seed)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` of every whole text.

    A null, empty or letterless text is ``und`` with score 0. ``rejected`` marks scores
    below the model's threshold. One row per input row; only id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(text) for text in batch["text"].to_pylist()]
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(names, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array([s < model.threshold or n == UNKNOWN for n, s in found], pa.bool_()),
                ],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return texts(docs).mapInArrow(compute, "doc_id long, lang_pred string, score double, rejected boolean")
