"""Personal data in documents: fixed patterns, and terms that give protected values away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Each
distinct value is an entity to protect. A term near it may reveal it even when the
value itself is masked: the information the term carries about the entity, their
pointwise mutual information over the whole corpus, is compared with the information
the entity holds. Terms that disclose more than a threshold share are marked too, in
every document, and can be masked with the rest. Entities seen once count like all
others; the estimate is smoothed, and a passage copied to many documents counts once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.common import saved, text_hash, texts

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LETTER = re.compile(r"[^\W\d_]")
TERM = re.compile(r"[^\W\d_]{3,}")
CONTEXT_CHARS, CONTEXT_TERMS = 120, 8  # on each side of a protected value
PASSAGE_TERMS = 4  # on each side of a term: where these are equal, the passage is a copy
TABLE_BITS = 22
SPAN = "struct<kind:string,start:int,end:int>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address starts where the characters allowed before its @ start, after any earlier address."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def protected_spans(text: str) -> list[tuple[str, int, int]]:
    """The fixed patterns' matches, by kind and start; ends are exclusive, both in code points."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def surroundings(text: str, start: int, end: int) -> list[str]:
    """The terms next to a span. A term that the edge of the context splits is left out."""
    first, last = max(0, start - CONTEXT_CHARS), min(len(text), end + CONTEXT_CHARS)
    if first and LETTER.match(text, first - 1):
        while first < start and LETTER.match(text, first):
            first += 1
    if LETTER.match(text, last):
        while last > end and LETTER.match(text, last - 1):
            last -= 1
    before, after = TERM.findall(text[first:start].lower()), TERM.findall(text[end:last].lower())
    return before[-CONTEXT_TERMS:] + after[:CONTEXT_TERMS]


def hashed(value: str) -> int:
    """As Spark's ``xxhash64``."""
    return xxhash.xxh64_intdigest(value.encode(), 42)


def first_places(words: list[str]) -> dict[str, int]:
    """Where each term first stands in a text's terms."""
    return dict(zip(reversed(words), range(len(words) - 1, -1, -1)))


def passage(words: list[str], at: int) -> int:
    """Identifies the passage around a term, whichever document it is in."""
    return hashed(" ".join(words[max(0, at - PASSAGE_TERMS) : at + PASSAGE_TERMS + 1])) >> 1


def find_protected(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``base`` (spans) and ``mentions`` of every document.

    A mention has its entity, its context and the terms nearby, each with the passage it first stands in.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    near_term = pa.struct([("term", pa.string()), ("passage", pa.int64())])
    mention = pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("terms", pa.list_(near_term))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, mentions = [], []
            for text in batch["text"].to_pylist():
                found = protected_spans(text)
                near = [surroundings(text, s, e) for _, s, e in found]
                words = TERM.findall(text.lower()) if found else []
                first = first_places(words)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
                mentions.append(
                    [
                        {
                            "entity": hashed(k + text[s:e].lower()) >> 1,
                            "context": hashed(" ".join(terms)) >> 1,
                            "terms": [{"term": t, "passage": passage(words, first[t])} for t in set(terms) if t in first],
                        }
                        for (k, s, e), terms in zip(found, near)
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(spans, pa.list_(kind)), pa.array(mentions, pa.list_(mention))],
                names=["doc_id", "text_hash", "base", "mentions"],
            )

    source = texts(docs).withColumn("text_hash", text_hash(F.col("text")))
    return source.mapInArrow(
        search,
        f"doc_id long, text_hash long, base array<{SPAN}>, mentions array<struct<entity:long,context:long,terms:array<struct<term:string,passage:long>>>>",
    )


def limits_by_hash(terms: DataFrame) -> Broadcast[bytes]:
    """One more than the passages each term may stand in (``most``), by the term's hash; 0 where there is no term.

    The table's size is fixed however many terms there are. Terms that share a place get
    the higher limit, and a few other words pass by chance; exact joins sort these out.
    """
    slot = F.xxhash64("term").bitwiseAND(F.lit((1 << TABLE_BITS) - 1)).cast("int").alias("slot")
    limit = F.least(F.lit(64), F.floor("most")).cast("int") + 1
    rows = terms.select(slot, limit.alias("limit")).groupBy("slot").agg(F.max("limit").alias("limit")).toArrow()
    table = np.zeros(1 << TABLE_BITS, np.uint8)
    table[rows["slot"].to_numpy()] = rows["limit"].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(table.tobytes())


def rare_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The terms less those that stand in more than ``most`` passages, as far as 64 bits show.

    Each passage sets one of a term's bits, so a term has at least as many passages as bits.
    A task stops looking at a term once its bits exceed the limit.
    """
    shared = limits_by_hash(terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, mask, done, bits = shared.value, (1 << TABLE_BITS) - 1, set(), {}

        def counted() -> pa.RecordBatch:
            columns = [pa.array(bits.keys(), pa.string()), pa.array(np.array([*bits.values()], np.uint64).view(np.int64))]
            return pa.RecordBatch.from_arrays(columns, names=["term", "bits"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                words = TERM.findall(text.lower())
                open_words = set(words) - done
                first = first_places(words) if open_words else {}
                for word in open_words:
                    limit = table[hashed(word) & mask]
                    if limit:
                        bits[word] = bits.get(word, 0) | 1 << (passage(words, first[word]) & 63)
                    if not limit or bits[word].bit_count() >= limit:
                        done.add(word)
            if len(bits) + len(done) > 500_000:
                yield counted()
                bits.clear()
                done.clear()
        yield counted()

    found = texts(docs).select("text").mapInArrow(search, "term string, bits long").groupBy("term").agg(F.bit_or("bits").alias("bits"))
    return terms.join(found, "term").where(F.bit_count("bits") <= F.col("most")).select("term", "most")


def term_occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``term``, ``start``, ``end``, ``passage`` of every occurrence of the terms."""
    shared = limits_by_hash(terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, mask, others = shared.value, (1 << TABLE_BITS) - 1, set()
        for batch in batches:
            found = []
            for doc_id, hashes, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_hash", "text"))):
                words = TERM.findall(text.lower())
                unknown = set(words) - others
                wanted = {word for word in unknown if table[hashed(word) & mask]}
                others |= unknown - wanted
                if wanted:
                    first = first_places(words)
                    around = {word: passage(words, first[word]) for word in wanted}
                    places = ((m[0].lower(), *m.span()) for m in TERM.finditer(text))
                    found += [(doc_id, hashes, word, s, e, around[word]) for word, s, e in places if word in wanted]
                if len(others) > 500_000:
                    others.clear()
            columns = zip(*found) if found else ((), (), (), (), (), ())
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "text_hash", "term", "start", "end", "passage"]
            )

    source = texts(docs).withColumn("text_hash", text_hash(F.col("text")))
    all_found = source.mapInArrow(search, "doc_id long, text_hash long, term string, start int, end int, passage long")
    return all_found.join(terms.select("term"), "term")


def revealing_terms(mentions: DataFrame, docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame] | None:
    """Terms that disclose a protected entity, and occurrences of the terms considered; None if there are none.

    Terms and entities are counted by the different passages they stand in, so copies of
    one passage are no further evidence. How likely a term's passage is to hold the entity
    is estimated as if half a passage more did and half a passage more did not: a single
    passage is weaker evidence than many.
    """
    each = mentions.select("text_hash", F.explode("mentions").alias("m")).select("text_hash", "m.*")
    n_docs = float(mentions.select("text_hash").distinct().count())
    held_by = F.least(F.count_distinct("text_hash"), F.count_distinct("context"))
    entities = each.groupBy("entity").agg((held_by / F.lit(n_docs)).alias("chance"))
    near = each.select("entity", F.inline("terms"))
    together = near.groupBy("entity", "term").agg(F.count_distinct("passage").alias("n_both"))
    # log(likely / chance) >= threshold * log(1 / chance), solved for the number of the term's passages.
    most = (F.col("n_both") + 0.5) / F.pow("chance", F.lit(1 - threshold)) - 1
    limits = together.join(entities, "entity").where("chance < 1").groupBy("term").agg(F.max(most).alias("most"))
    # Most common words are ruled out by their passages near entities alone.
    least = near.groupBy("term").agg(F.count_distinct("passage").alias("n_least"))
    considered = saved(limits.join(least, "term").where("n_least <= most").select("term", "most"), "entity-terms")
    candidates = saved(rare_terms(docs, considered), "rare-terms")
    if candidates.isEmpty():
        return None
    occurrences = saved(term_occurrences(docs, candidates), "term-occurrences")
    counts = occurrences.groupBy("term").agg(F.count_distinct("passage").alias("n_term"))
    return candidates.join(counts, "term").where("n_term <= most").select("term"), occurrences


def private_spans(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """The personal data of every whole text.

    One row per input row: ``doc_id``, ``text_hash``, ``base`` (the fixed patterns' spans, by
    kind and start) and ``terms`` (spans of terms that disclose at least ``threshold`` of the
    information of a protected value, by start). Null and empty texts have none. An empty
    table gives an empty result; other columns are not read.
    """
    found = saved(find_protected(docs), "protected-spans")
    revealed = revealing_terms(found, docs, threshold)
    none = F.array().cast(f"array<{SPAN}>")
    if revealed is None:
        return found.select("doc_id", "text_hash", "base", none.alias("terms"))
    terms, occurrences = revealed
    span = F.struct(F.lit("term").alias("kind"), "start", "end")
    marked = occurrences.join(terms, "term").groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(span)).alias("terms"))
    marked = saved(marked, "term-spans").toDF("_id", "_hash", "terms")
    same = found["doc_id"].eqNullSafe(marked["_id"]) & (found["text_hash"] == marked["_hash"])
    return found.join(marked, same, "left").select("doc_id", "text_hash", "base", F.coalesce("terms", none).alias("terms"))


def sanitized(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every span replaced by its kind in brackets, such as ``[email]``."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = []
            for text, found in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                parts, done = [], 0
                for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= done:
                        parts += [text[done : s["start"]], f"[{s['kind']}]"]
                    done = max(done, s["end"])
                masked.append("".join(parts) + text[done:])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(masked, pa.string())], names=["doc_id", "text"])

    rows = texts(docs).withColumn("text_hash", text_hash(F.col("text")))
    found = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.concat("base", "terms").alias("spans"))
    found = found.dropDuplicates(["_id", "_hash"])
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]) & (rows["text_hash"] == found["_hash"]))
    return joined.select("doc_id", "text", "spans").mapInArrow(mask, "doc_id long, text string")
