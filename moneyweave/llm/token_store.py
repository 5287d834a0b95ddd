"""Token ids of documents in compressed files with access to single documents.

Documents are stored in ascending id order. The ids of each are compressed on their
own with zstandard, so one short document can be read without its neighbours; a
dictionary trained on serialized id arrays, shared by all, makes up for their small
size. The files are Parquet, so any store Spark writes to can hold them:

- ``blocks``: one row per run of documents, with their ids, the offsets and token
  counts of their frames, the frames themselves and the hash of the dictionary used;
- ``dictionary``: its bytes and hash.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moneyweave.llm.common import text_hash, texts

WORD = re.compile("[^ \t-\r]+")  # the tokenizer never joins characters across these spaces
SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to str.split, but characters to the tokenizer
# The split pattern of the word vocabulary, and what it comes to in lower-case words of ASCII and western letters.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WESTERN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
WESTERN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# The characters that byte-level vocabularies write for bytes without a visible character of their own.
BYTE_SIGNS = {byte: 256 + byte for byte in range(33)} | {byte: 162 + byte for byte in range(127, 161)} | {173: 323}
REMEMBERED = 400_000  # words whose ids a worker keeps, some 80 MB; beyond that it starts afresh
DICTIONARY_BYTES = 65_536
BLOCKS = """shard long, block long, first_id long, last_id long, start long, tokens long, doc_ids array<long>,
 counts array<long>, offsets array<long>, frames binary, width int, dictionary_hash string"""


def split_words(text: str) -> list[str]:
    """Parts of a text that the tokenizer encodes independently of each other."""
    return WORD.findall(text) if SEPARATORS.search(text) else text.split()


class WordIds(dict):
    """Ids of words as little-endian unsigned integers of ``width`` bytes, worked out when first asked for.

    Words of ASCII and western letters are cut into parts here and only new parts go
    to the tokenizer's model, if the tokenizer lower-cases and has the pattern above.
    All other words, and any that may hold a special token, take the whole tokenizer.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.packed = struct.Struct("<H" if self.width == 2 else "<I").pack
        self.cuts_western = json.dumps(PATTERN) in definition and '"Lowercase"' in definition

    def __missing__(self, word: str) -> bytes:
        if not self.cuts_western or not WESTERN.fullmatch(word) or "<|" in word:
            ids = self.pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            lower = word.lower()
            parts = [lower] if lower.isalpha() else WESTERN_PARTS.findall(lower)
            if len(parts) > 1:
                ids = b"".join([self[part] for part in parts])
            elif lower != word:
                ids = self[lower]
            else:
                signs = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS)
                ids = self.pack([token.id for token in self.model.tokenize(signs)])
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def pack(self, ids: list[int]) -> bytes:
        return b"".join([self.packed(i) for i in ids])

    def encode(self, text: str, end_id: int) -> bytes:
        """The ids of a whole text and the end id."""
        return b"".join(map(self.__getitem__, split_words(text))) + self.pack([end_id])


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordIds:
    """The tokenizer of a Python worker; later tasks of the same job start from the words it knows.

    Tasks already keep all cores busy, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(definition)


def train_dictionary(docs: DataFrame, definition: str, end_id: int, sample: int) -> bytes:
    """A dictionary from the ids of at most ``sample`` documents, those with the smallest id hashes.

    Too few or too short documents to train on give a dictionary of their plain ids.
    """
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    part = F.substring("text", 1, 20_000).alias("text")  # one long document shall not outweigh the others
    rows = docs.join(F.broadcast(picked), "doc_id").select(part).limit(sample).collect()
    tokenizer = WordIds(definition)
    arrays = [tokenizer.encode(row["text"], end_id) for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[:DICTIONARY_BYTES]


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1, dictionary_sample: int = 1000
) -> None:
    """Encodes every whole text, appends ``end_id`` and writes the files under ``path``.

    Null and empty texts hold the end id alone. Null document ids come first; rows
    repeated with one id stay next to each other. An empty table writes files without
    rows. Other columns of ``docs`` are not read. Texts move once, to put them in order.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as lines:
        definition = lines.read()
    rows = texts(docs)
    dictionary = train_dictionary(rows, definition, end_id, dictionary_sample)
    dictionary_hash = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast((definition, dictionary))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary = shared.value
        tokenizer = worker_tokenizer(definition)
        compressor = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        shard, start = TaskContext.get().partitionId(), 0
        for block, batch in enumerate(b for b in batches if b.num_rows):
            arrays = [tokenizer.encode(text.as_py(), end_id) for text in batch["text"]]
            frames = [compressor.compress(ids) for ids in arrays]
            counts = [len(ids) // tokenizer.width for ids in arrays]
            ids = batch["doc_id"].to_pylist()
            row = {
                "shard": shard,
                "block": block,
                "first_id": ids[0],
                "last_id": ids[-1],
                "start": start,
                "tokens": sum(counts),
                "doc_ids": ids,
                "counts": counts,
                "offsets": np.cumsum([0, *map(len, frames)]).tolist(),
                "frames": b"".join(frames),
                "width": tokenizer.width,
                "dictionary_hash": dictionary_hash,
            }
            start += row["tokens"]
            yield pa.RecordBatch.from_pylist([row], schema=ARROW_BLOCKS)

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", text_hash(F.col("text")))
    ordered.mapInArrow(pack, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(dictionary_hash, bytearray(dictionary))], "hash string, bytes binary").write.parquet(
        f"{path}/dictionary"
    )


ARROW_BLOCKS = pa.schema(
    [(name, pa.int64()) for name in ("shard", "block", "first_id", "last_id", "start", "tokens")]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "counts", "offsets")]
    + [("frames", pa.binary()), ("width", pa.int32()), ("dictionary_hash", pa.string())]
)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    With ``doc_ids``, only the blocks that may hold them are read and only their frames
    decompressed. A dictionary other than the one the frames were written with is an error.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, expected = bytes(stored["bytes"]), stored["hash"]
    if hashlib.sha256(dictionary).hexdigest() != expected:
        raise ValueError(f"{path}: the dictionary does not match its hash")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per shard, of which there are as many as there were write tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("all"))
    shards = shards.select(F.col("shard").alias("_shard"), F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base"))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        overlaps = [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in sorted(wanted)]
        blocks = blocks.where(F.exists(F.array(F.lit(False), *overlaps), lambda x: x))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_hash"] != expected:
                    raise ValueError("a block was written with another dictionary")
                found, start, frames = [], block["base"] + block["start"], memoryview(block["frames"])
                ends = block["offsets"]
                for i, (doc_id, count) in enumerate(zip(block["doc_ids"], block["counts"])):
                    if wanted is None or doc_id in wanted:
                        ids = np.frombuffer(reader.decompress(frames[ends[i] : ends[i + 1]]), f"<u{block['width']}")
                        found.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start += count
                columns = zip(*found) if found else ((), (), (), ())
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start", "n_tokens", "ids"]
                )

    placed = blocks.join(F.broadcast(shards), blocks["shard"] == shards["_shard"])
    return placed.select("doc_ids", "counts", "offsets", "frames", "width", "dictionary_hash", "start", "base").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary"
    )
