"""Quality rules from how well public vocabularies can write a text.

A tokenizer's vocabulary was learned from ordinary text, so ordinary text needs few
tokens. Garbled words, encoding damage and markup need more of them, fall back to single
bytes, or repeat the same few. Each text gets three measures: characters per token (by
the vocabulary that does best), the share of tokens that are single bytes, and the
entropy of its tokens in bits. What is ordinary differs between languages, so the limits
are taken from the corpus itself: per language, or per script where no language is known.

Beside them stand plain counts of words, symbols, repeated lines and repeated phrases.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.byte_bpe import PATTERN, read_ranks
from moneyweave.llm.common import limit_batches, saved, text_hash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REMEMBERED = 500_000  # words whose tokens a worker keeps, some 150 MB; beyond that it starts afresh
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "entropy"]
MEASURED = ", ".join(
    ["doc_id long", "text_hash long", "lang string", "script string"]
    + [f"{name} long" for name in COUNTS]
    + [f"{name} double" for name in MEASURES]
)


class Remembered(dict):
    """What a function gives for each word, worked out when first asked for."""

    def __init__(self, find: Callable[[str], bytes | int]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes | int:
        found = self.find(word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = found
        return found


class Vocabularies:
    """Two vocabularies: one of word pieces, whose tokens are counted one by one, and one of byte sequences.

    Travels as the files' contents; each worker builds the tokenizers when it first needs them.
    """

    def __init__(self, pieces: bytes, ranks: list[bytes]) -> None:
        self.pieces, self.ranks, self.ready = pieces, ranks, False

    def __reduce__(self) -> tuple:
        return Vocabularies, (self.pieces, self.ranks)

    def build(self) -> None:
        piece = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        ranks = {entry: rank for rank, entry in enumerate(self.ranks)}
        byte_level = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.single_bytes = np.array([i for i in range(piece.get_piece_size()) if piece.is_byte(i)])
        self.piece_ids = Remembered(lambda word: array("i", piece.encode(word)).tobytes())
        self.lengths = Remembered(lambda word: len(byte_level.encode_ordinary(" " + word)))
        self.size, self.ready = piece.get_piece_size(), True


def read_vocabularies(pieces_path: str, ranks_path: str) -> Vocabularies:
    with open(pieces_path, "rb") as file:
        return Vocabularies(file.read(), read_ranks(ranks_path))


@lru_cache(maxsize=10_000)
def script_of(char: str) -> str | None:
    """The script of a letter, by the first word of its Unicode name; None for other characters."""
    return unicodedata.name(char, "").split(" ")[0] or None if char.isalpha() else None


def main_script(text: str) -> str | None:
    """The script of most letters (ties: the first in the alphabet)."""
    if text.isascii():
        return "LATIN" if re.search("[A-Za-z]", text) else None
    found: Counter = Counter()
    for char, n in Counter(text).items():
        found[script_of(char)] += n
    del found[None]
    return min(found, key=lambda script: (-found[script], script), default=None)


def repeated_words(words: list[str]) -> int:
    """How many words stand in a run of three words that the text holds more than once."""
    runs = list(zip(words, words[1:], words[2:]))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    again = np.fromiter(map(counts.__getitem__, runs), np.int64, len(runs)) > 1
    held = np.zeros(len(words), bool)
    for shift in range(3):
        held[shift : shift + len(runs)] |= again
    return int(held.sum())


def measure_text(text: str, vocabularies: Vocabularies) -> tuple:
    """The script, counts and measures of one text; the measures are null for a text without words."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    chars = sum(map(len, words))
    counts = (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))
    if not words:
        return None, *counts, None, None, None
    ids = np.frombuffer(b"".join(map(vocabularies.piece_ids.__getitem__, words)), np.int32)
    times = np.bincount(ids, minlength=vocabularies.size)
    byte_share = times[vocabularies.single_bytes].sum() / len(ids)
    times = times[times > 0]
    entropy = np.log2(len(ids)) - (times * np.log2(times)).sum() / len(ids)
    fewest = min(len(ids), sum(map(vocabularies.lengths.__getitem__, words)))
    return main_script(text), *counts, chars / fewest, float(byte_share), float(entropy)


def measure(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Counts and measures of every whole text, with its text hash, language (where the table has one) and script."""
    spark = docs.sparkSession
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(vocabularies)
    lang = docs["lang"].cast("string") if "lang" in docs.columns else F.lit(None).cast("string")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = shared.value
        if not vocabularies.ready:
            vocabularies.build()
        kinds = [pa.string(), *[pa.int64()] * len(COUNTS), *[pa.float64()] * len(MEASURES)]
        for batch in batches:
            rows = [measure_text(text, vocabularies) for text in batch["text"].to_pylist()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], batch["lang"], *columns],
                names=["doc_id", "text_hash", "lang", "script", *COUNTS, *MEASURES],
            )

    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"),
        text_hash(docs["text"]).alias("text_hash"), lang.alias("lang"),
    ).mapInArrow(compute, MEASURED)


def bands(measured: DataFrame, min_words: int, min_texts: int, width: float) -> DataFrame:
    """The ordinary range of each measure per ``kind`` of text: the middle half, widened by ``width`` times its size.

    Copies of a text count once, so that a page copied many times doesn't become what is ordinary.
    Kinds with fewer than ``min_texts`` different texts have no range.
    """
    quarters = [F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.75)), 10_000).alias(name) for name in MEASURES]
    found = (
        measured.where(F.col("n_words") >= min_words)
        .dropDuplicates(["text_hash"])
        .groupBy("kind")
        .agg(F.count("*").alias("texts"), *quarters)
        .where((F.col("texts") >= min_texts) & F.col("kind").isNotNull())
    )
    ranges = []
    for name in MEASURES:
        low, high = F.get(name, 0), F.get(name, 1)
        ranges += [(low - width * (high - low)).alias(f"{name}_from"), (high + width * (high - low)).alias(f"{name}_to")]
    return found.select("kind", *ranges)


def fertility_rules(
    docs: DataFrame,
    vocabularies: Vocabularies,
    min_words: int = 50,
    max_repeated: int = 50,
    min_texts: int = 100,
    width: float = 3.0,
    byte_allowance: float = 0.05,
) -> DataFrame:
    """The measures of every document, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` per cent of them in
    repeated runs of three. Of the others those are not kept whose characters per token or entropy lie
    outside the ordinary range of their language or script, or whose share of single bytes is above both
    that range and ``byte_allowance``. A kind of text too rare for a range is kept.

    Null texts count as empty and have no words. One row per input row, repeated rows and null ids
    included; an empty table gives an empty result. Only ``doc_id``, ``text`` and ``lang`` are read; without
    a ``lang`` column the script alone decides.
    """
    kind = F.coalesce(F.col("lang"), F.col("script")).alias("kind")
    measured = saved(measure(docs, vocabularies).select("*", kind), "text-measures")
    ranges = saved(bands(measured, min_words, min_texts, width), "ordinary-ranges")
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    odd = (
        outside("chars_per_token")
        | outside("entropy")
        | F.coalesce(F.col("byte_share") > F.greatest(F.col("byte_share_to"), F.lit(byte_allowance)), F.lit(False))
    )
    return measured.join(ranges, "kind", "left").select(
        "doc_id", "kind", *COUNTS, *MEASURES, base_failed.alias("base_failed"), (~(base_failed | odd)).alias("kept")
    )


def outside(name: str) -> Column:
    return F.coalesce(~F.col(name).between(F.col(f"{name}_from"), F.col(f"{name}_to")), F.lit(False))
