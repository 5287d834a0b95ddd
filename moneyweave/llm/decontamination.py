"""Finding benchmark items inside documents, with DataFrame functions only.

Documents are compared with benchmark items in windows as long as the item:

1. A window close enough to an item holds all but a small share of the weight of
   the item's word shingles. So of any choice of shingles that outweighs that
   share, it holds at least one. Each item takes the shingles with the longest
   words as such anchors; a bitmap of the anchor words, of fixed size, shows where
   in a document to look. An anchor's place in its item says where the window starts.
2. Each such window gets a SimHash fingerprint over its words, which is compared
   with those of all items of its length. The radius is wide, as an item cut off at
   the end and followed by other text can be far from the whole one; at such a radius
   an index by parts of the fingerprint would leave out hardly any item.
3. The items found are verified exactly: the weight of the item's shingles that
   the window holds, as a share of the weight of all its shingles. A shingle weighs
   more the fewer items share it.

The items are searched in portions of bounded size, each of which fits a
broadcast; the documents are scanned once per portion and never shuffled.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyweave.llm.common import saved, text_hash, without_rows

BITMAP_WORDS = 1 << 16  # 64-bit words: half a megabyte
ITEMS_AT_ONCE = 20_000  # a few hundred words each: at most some hundred MB to broadcast


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(words: Column, length: int) -> Column:
    """One hash for each run of ``length`` words, in order; none for fewer words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))


def simhash(words: Column) -> Column:
    """64-bit SimHash over the hashes of single words: a bit is set if over half of them have it."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("long"),
        lambda acc, bit: F.when(
            F.size(F.filter(hashes, lambda h: F.call_function("getbit", h, bit) == 1)) * 2 > F.size(hashes),
            acc.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)),
        ).otherwise(acc),
    )


def total_weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0.0), lambda total, s: total + s["weight"])


def benchmark_index(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """The items (``item_id``, ``text``, each text once) with their words, weighted shingles and fingerprint. Items shorter than a shingle are left out."""
    items = benchmark.select("item_id", words_of(benchmark["text"]).alias("words")).where(
        F.size("words") >= shingle_words
    )
    items = items.select("*", F.array_distinct(shingle_hashes(F.col("words"), shingle_words)).alias("shingles"))
    each = items.select("item_id", F.size("words").alias("n_words"), F.explode("shingles").alias("shingle"))
    n_items = items.count()
    shared = each.groupBy("shingle").agg(F.count("*").alias("in_items"))
    weight = F.log1p(F.lit(n_items) / F.col("in_items")).alias("weight")
    weights = (
        each.join(shared, "shingle")
        .groupBy("item_id", "n_words")
        .agg(F.collect_list(F.struct("shingle", weight)).alias("weighted"))
    )
    marked = items.select("item_id", F.size("words").alias("n_words"), "words", simhash(F.col("words")).alias("item_print"))
    return marked.join(weights, ["item_id", "n_words"])


def anchors(items: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """For each item, shingles that weigh more than a matching window may lack.

    ``word`` is the shingle's longest word and ``word_at`` its place in the shingle;
    ``offset`` is the shingle's place in an item of ``n_words``.
    """
    length_first = F.transform(
        F.slice("words", F.col("offset") + 1, shingle_words), lambda w, k: F.struct(F.length(w), (-k).alias("k"), w.alias("w"))
    )
    each = (
        items.select("item_id", "n_words", "words", F.inline("weighted"))
        .withColumn(
            "offset", (F.array_position(shingle_hashes(F.col("words"), shingle_words), F.col("shingle")) - 1).cast("int")
        )
        .withColumn("longest", F.array_max(length_first))
    )
    of_item = Window.partitionBy("item_id")
    ordered = of_item.orderBy(F.desc("longest"), "shingle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lighter = F.sum("weight").over(ordered) - F.col("weight") <= (1 - threshold) * F.sum("weight").over(of_item) + 1e-9
    return (
        each.withColumn("needed", lighter)
        .where("needed")
        .select(F.col("longest.w").alias("word"), (-F.col("longest.k")).alias("word_at"), "shingle", "n_words", "offset")
        .distinct()
    )


def word_bitmap(words: DataFrame) -> Column:
    """A literal bitmap of ``BITMAP_WORDS`` * 64 bits with one bit set for each word's hash; its size never grows."""
    h = F.xxhash64("word")
    rows = (
        words.select(bitmap_slot(h).alias("slot"), F.call_function("shiftleft", F.lit(1).cast("long"), bitmap_bit(h)).alias("bit"))
        .groupBy("slot")
        .agg(F.bit_or("bit").alias("bits"))
        .collect()
    )
    bits = [0] * BITMAP_WORDS
    for row in rows:
        bits[row["slot"]] = row["bits"]
    return F.from_json(F.lit(json.dumps(bits)), "array<bigint>")


def bitmap_slot(h: Column) -> Column:
    return h.bitwiseAND(F.lit(BITMAP_WORDS - 1)).cast("int")


def bitmap_bit(h: Column) -> Column:
    return F.shiftrightunsigned(h, 58).cast("int")


def anchor_places(words: Column, bitmap: Column) -> Column:
    """Where in ``words`` an anchor word may stand."""

    def marked(word: Column, at: Column) -> Column:
        h = F.xxhash64(word)
        return F.when(F.call_function("getbit", F.get(bitmap, bitmap_slot(h)), bitmap_bit(h)) == 1, at)

    return F.filter(F.transform(words, marked), lambda at: at.isNotNull())


def _matches(docs: DataFrame, items: DataFrame, shingle_words: int, radius: int, threshold: float) -> DataFrame:
    """Matches of one portion of the items, small enough to broadcast."""
    places = saved(anchors(items, shingle_words, threshold), "benchmark-anchors")
    first = F.col("at") - F.col("word_at")
    here = F.xxhash64(*[F.get("words", first + k) for k in range(shingle_words)])
    start = F.greatest(F.lit(0), F.least(first - F.col("offset"), F.size("words") - F.col("n_words")))
    found = (
        docs.select("doc_id", "text_hash", "words", F.explode(anchor_places(F.col("words"), word_bitmap(places))).alias("at"))
        .withColumn("word", F.get("words", F.col("at")))
        .join(F.broadcast(places), "word")
        .where((first >= 0) & (first + shingle_words <= F.size("words")) & (here == F.col("shingle")))
        .select("doc_id", "text_hash", "n_words", start.alias("start"), "words")
        .select("doc_id", "text_hash", "n_words", "start", F.slice("words", F.col("start") + 1, F.col("n_words")).alias("window"))
    )
    windows = found.groupBy("doc_id", "text_hash", "n_words", "start").agg(F.first("window").alias("window"))
    windows = windows.select("*", simhash(F.col("window")).alias("print"))

    prints = items.select("item_id", F.col("n_words").alias("item_words"), "item_print")
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius
    candidates = windows.join(F.broadcast(prints), (F.col("n_words") == F.col("item_words")) & close)
    shingles = candidates.select(
        "doc_id", "text_hash", "start", "item_id", shingle_hashes(F.col("window"), shingle_words).alias("held")
    )
    held = F.filter("weighted", lambda s: F.array_contains("held", s["shingle"]))
    share = total_weight(held) / total_weight(F.col("weighted"))
    return (
        shingles.join(F.broadcast(items.select("item_id", "weighted")), "item_id")
        .select("doc_id", "text_hash", "item_id", "start", share.alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 28,
    items_at_once: int = ITEMS_AT_ONCE,
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``text_hash``, ``item_id``, ``first_word``, ``similarity``.

    One row per document and item, at the place of greatest similarity (ties: the
    first). Null and empty texts match nothing; benchmark items of fewer words than
    a shingle cannot be told from chance and match nothing; rows with a null id are
    reported under a null id, told apart by text hash. Different items may share an
    id or have none, and one text may stand under several ids. A document shorter than an
    item is compared as a whole. Either table may be empty. Other columns are not read.
    """
    prepared = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash(docs["text"]).alias("text_hash"), words_of(docs["text"]).alias("words")
    )
    bench = benchmark.where(benchmark["text"].isNotNull()).select(
        benchmark["item_id"].alias("named"), benchmark["text"], text_hash(benchmark["text"]).alias("item_id")
    )
    items = saved(benchmark_index(bench.dropDuplicates(["item_id"]), shingle_words), "benchmark-index")
    portions = max(1, -(-items.count() // items_at_once))
    portion = F.pmod(F.xxhash64("item_id"), F.lit(portions))
    found = [
        _matches(prepared, items.where(portion == i), shingle_words, radius, threshold) for i in range(portions)
    ]
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(best)
        .join(bench.select("item_id", "named").distinct(), "item_id")
        .groupBy("doc_id", "text_hash", F.col("named").alias("item_id"))
        .agg(F.max("best").alias("best"))
        .select("doc_id", "text_hash", "item_id", (-F.col("best.before")).alias("first_word"), "best.similarity")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged."""
    return without_rows(docs, saved(benchmark_matches(docs, benchmark), "benchmark-matches"))
