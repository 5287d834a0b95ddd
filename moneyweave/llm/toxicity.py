"""Toxicity scores from gradient-boosted trees over a few dense features.

The features of a text are the densities of lexicon terms, how close these stand to
words that address the reader, and the rates of capitals, punctuation and disguised
spellings. Part of the lexicon is given; the rest is learned from labelled texts as
words and word beginnings, so inflected forms count, in any language. Isotonic
regression on rows kept out of the trees' training turns margins into probabilities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.common import saved, text_hash, texts, without_rows

# Insults to start from; labelled texts add the others.
INSULTS = ("idiot", "stupid", "moron", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "clown")
# Words that address the reader: English, German, French, Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine deinen euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes tus".split()
)
# Characters that stand in for letters in disguised spellings.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": "", ".": "", "-": "", "_": ""})
BEGINNINGS = (4, 5)  # letters of a word beginning that can be a term
NEAR = 5  # words between an insult and an address that count as close
FEATURES = ["terms", "term_share", "addressed", "disguised_terms", "disguised_share", "capitals", "exclaims", "punctuation", "words"]
WORD = re.compile(r"\S+")


def beginnings(words: Column, letters: int) -> Column:
    longer = F.filter(words, lambda w: F.length(w) > letters)
    return F.transform(longer, lambda w: F.concat(F.substring(w, 1, letters), F.lit("~")))


def term_forms(words: Column) -> Column:
    """The terms a text offers the lexicon: its distinct words and their beginnings (marked by a ``~``)."""
    return F.array_distinct(F.concat(words, *[beginnings(words, n) for n in BEGINNINGS]))


def learn_lexicon(labelled: DataFrame, size: int, min_texts: int = 5) -> list[str]:
    """The terms that occur in toxic texts far more often than in others, strongest first.

    Needs ``text`` and ``label``. A term counts once per text and must occur in
    ``min_texts`` toxic ones and be twenty times as frequent there.
    """
    toxic, clean = (max(1, labelled.where(F.col("label") == value).count()) for value in (1, 0))
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) > 2))
    lift = ((F.col("in_toxic") + 0.5) / toxic) / ((F.col("in_clean") + 0.5) / clean)
    rows = (
        labelled.select("label", words.alias("words"))
        .select("label", F.explode(term_forms(F.col("words"))).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("in_toxic"), F.sum(1 - F.col("label")).alias("in_clean"))
        .where((F.col("in_toxic") >= min_texts) & (lift >= 20))
        .orderBy(F.desc(lift), "term")
        .limit(size)
        .collect()
    )
    return [row["term"] for row in rows]


class TermMarks(dict):
    """What each written word is: 1 a lexicon term, 2 one in disguise, 4 any disguised word, 8 an address, 16 all capitals."""

    def __init__(self, lexicon: frozenset[str]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def _is_term(self, word: str) -> bool:
        return word in self.lexicon or any(len(word) > n and word[:n] + "~" in self.lexicon for n in BEGINNINGS)

    def __missing__(self, written: str) -> int:
        core = written.strip(".,;:!?\"'()[]{}<>|")
        word = core.lower()
        plain = word.translate(DISGUISES)
        disguised = plain != word and len(plain) > 2 and plain.isalpha() and not core.isdigit()
        mark = (
            self._is_term(word)
            | (disguised and self._is_term(plain)) << 1
            | disguised << 2
            | (word in SECOND_PERSON) << 3
            | (len(core) > 2 and core.isupper()) << 4
        )
        if len(self) >= 300_000:
            self.clear()
        if len(written) < 100:
            self[written] = mark
        return mark


def text_features(text: str, marks: TermMarks) -> list[float]:
    """The values of ``FEATURES`` for one text; all zero for one without words."""
    found = list(map(marks.__getitem__, WORD.findall(text)))
    n = len(found)
    if not n:
        return [0.0] * len(FEATURES)
    terms = [i for i, m in enumerate(found) if m & 3]
    addresses = [i for i, m in enumerate(found) if m & 8] if terms else []
    close, k = 0, 0
    for i in terms:
        while k < len(addresses) and addresses[k] < i - NEAR:
            k += 1
        close += k < len(addresses) and addresses[k] <= i + NEAR
    disguised = sum(m & 4 > 0 for m in found) if any(m & 4 for m in set(found)) else 0
    capitals = sum(m & 16 > 0 for m in found) if any(m & 16 for m in set(found)) else 0
    marks_used = sum(map(text.count, ".,;:!?"))
    return [
        math.log1p(len(terms)),
        len(terms) / n,
        math.log1p(close),
        math.log1p(sum(found[i] & 2 > 0 for i in terms)),
        disguised / n,
        capitals / n,
        text.count("!") / n,
        marks_used / n,
        math.log1p(n),
    ]


def features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``features`` (an array, in the order of ``FEATURES``) of every document."""
    terms = frozenset(lexicon) | frozenset(INSULTS)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = TermMarks(terms)
        for batch in batches:
            rows = [text_features(t, marks) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(rows, pa.list_(pa.float64()))],
                names=["doc_id", "text_hash", "features"],
            )

    source = texts(docs).withColumn("text_hash", text_hash(F.col("text")))
    return source.mapInArrow(compute, "doc_id long, text_hash long, features array<double>")


@dataclass
class ToxicityModel:
    """A learned lexicon, the trees over the features, and the calibration points of their probabilities."""

    lexicon: list[str]
    trees: GBTClassificationModel | None
    raw: list[float]
    calibrated: list[float]

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``text_hash`` and ``score`` (0 to 1) of every document; texts without words are scored too."""
        rows = features(docs, self.lexicon)
        if self.trees is None:
            return rows.select("doc_id", "text_hash", F.lit(0.0).alias("score"))
        scored = self.trees.transform(rows.withColumn("vector", array_to_vector("features")))
        return scored.select("doc_id", "text_hash", interpolate(probability(), self.raw, self.calibrated).alias("score"))


def probability() -> Column:
    return F.get(vector_to_array(F.col("probability")), 1)


def interpolate(x: Column, points: list[float], values: list[float]) -> Column:
    """Piecewise linear between the points, level beyond them."""
    result = F.lit(float(values[-1]))
    for i in range(len(points) - 1, 0, -1):
        width = points[i] - points[i - 1]
        slope = (values[i] - values[i - 1]) / width if width > 0 else 0.0
        result = F.when(x < points[i], F.lit(values[i - 1]) + (x - points[i - 1]) * slope).otherwise(result)
    return F.when(x <= points[0], F.lit(float(values[0]))).otherwise(result)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, lexicon_size: int = 1000, seed: int = 7) -> ToxicityModel:
    """Fits the model on at most about ``max_rows`` labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); null ids, labels and texts are
    passed over. When there are more labelled rows, a fixed share is taken by a hash of
    the id. One row in five is kept for the calibration. With no toxic or no
    clean row to learn from, the model scores every text 0.
    """
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    usable = usable.dropDuplicates(["doc_id"])
    share = min(1.0, max_rows / max(1, usable.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    drawn = usable.where(draw < int(share * 1_000_000))
    known = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    known = saved(known, "toxicity-training")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return ToxicityModel([], None, [0.0], [0.0])
    fold = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(5))
    lexicon = learn_lexicon(known.where(fold > 0), lexicon_size)
    rows = features(known, lexicon).join(known.select("doc_id", "label"), "doc_id")
    rows = saved(rows.select("label", fold.alias("fold"), "features"), "toxicity-features")
    rows = rows.withColumn("vector", array_to_vector("features"))
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=10, maxDepth=3, stepSize=0.3, seed=seed)
    fitted = trees.fit(rows.where("fold > 0"))
    judged = fitted.transform(rows.where("fold = 0")).select(probability().alias("p"), F.col("label").cast("double"))
    if judged.isEmpty():
        judged = fitted.transform(rows).select(probability().alias("p"), F.col("label").cast("double"))
    isotonic = IsotonicRegression(featuresCol="p", labelCol="label").fit(judged)
    return ToxicityModel(lexicon, fitted, isotonic.boundaries.toArray().tolist(), isotonic.predictions.toArray().tolist())


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents scored below the threshold by a model learned from the labels, all columns unchanged."""
    scores = train(docs, labels).score(docs)
    return without_rows(docs, scores.where(F.col("score") >= threshold))
