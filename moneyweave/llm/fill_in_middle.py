"""Rearranging texts so that a language model learns to fill in a missing middle part.

A text is cut twice at random character boundaries and written as prefix, suffix, middle
(or suffix, prefix, middle) with a marker before each part. The cuts count characters but
the text is stored as UTF-8 bytes, so each document gets a small index from characters to
bytes: straight lines fitted to all character boundaries within a fixed error, and the
error left at every boundary in one byte each. A cut is predicted from its line and put
right by the stored error. A text of plain ASCII is one line without errors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.common import texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class BoundaryIndex:
    """The byte offset of every character boundary of a UTF-8 text, as lines plus one byte of error each."""

    def __init__(self, data: bytes, error: int = 100, block: int = 4096) -> None:
        if not 0 < error <= 126:
            raise ValueError("errors must fit one signed byte")
        starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        offsets = np.append(starts, len(data))
        self.characters = len(starts)
        self.errors = np.empty(len(offsets), np.int8)
        lines, first = [], 0
        while first < len(offsets):
            end, slope = fit_line(offsets, first, error, block)
            lines.append((first, offsets[first], slope))
            for at in range(first, end, block):
                run = np.arange(at, min(at + block, end))
                self.errors[run] = offsets[run] - on_line(run, *lines[-1])
            first = end
        self.first, self.base, self.slopes = map(np.array, zip(*lines))

    def offsets(self, ranks: list[int]) -> list[int]:
        """The byte offsets at which the characters with these numbers start."""
        rank = np.array(ranks)
        line = np.searchsorted(self.first, rank, side="right") - 1
        return (on_line(rank, self.first[line], self.base[line], self.slopes[line]) + self.errors[rank]).tolist()


def on_line(rank: np.ndarray, first: np.ndarray, base: np.ndarray, slope: np.ndarray) -> np.ndarray:
    return base + np.floor(slope * (rank - first)).astype(np.int64)


def fit_line(offsets: np.ndarray, first: int, error: int, block: int) -> tuple[int, float]:
    """The longest line from boundary ``first`` that stays within ``error`` bytes: where it ends, and its slope.

    Every boundary narrows the range of slopes that are still possible; the line ends where none is left.
    """
    low, high, at = 0.0, 4.0, first + 1
    while at < len(offsets):
        part = offsets[at : at + block]
        run = np.arange(at - first, at - first + len(part))
        rise = part - offsets[first]
        lows = np.maximum(np.maximum.accumulate((rise - error) / run), low)
        highs = np.minimum(np.minimum.accumulate((rise + error) / run), high)
        closed = np.flatnonzero(lows > highs)
        kept = closed[0] if len(closed) else len(part)
        if kept:
            low, high = lows[kept - 1], highs[kept - 1]
        at += int(kept)
        if len(closed):
            break
    return at, 1.0 if low <= 1.0 <= high else (low + high) / 2


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four random numbers below 2**32 that depend only on the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearranged(text: str, doc_id: int | None, seed: int, share: int, suffix_first: int) -> tuple:
    """``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of one text."""
    one, two, chosen, order = draws(doc_id, seed)
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or chosen % 100 >= share:
        return len(text), "plain", None, None, text
    data = text.encode()
    index = BoundaryIndex(data)
    start, end = sorted((one % (index.characters + 1), two % (index.characters + 1)))
    cut, stop = index.offsets([start, end])
    prefix, middle, suffix = (part.decode() for part in (data[:cut], data[cut:stop], data[stop:]))
    if order % 100 < suffix_first:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return index.characters, form, start, end - start, output


def fill_in_middle(docs: DataFrame, share: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every whole text.

    ``share`` per cent of the texts are rearranged, ``suffix_first`` per cent of these with the suffix
    first (form 'spm', else 'psm'). The rest stay as they are (form 'plain', no part lengths), as do
    empty texts and texts that already hold a marker. Cuts and choices depend only on seed and id, so
    repeated rows give equal results and a re-run gives the same. Null texts count as empty; rows with a
    null id share one draw; an empty table gives an empty result. Other columns are not read.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_string())
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            rows = [rearranged(t, i, seed, share, suffix_first) for t, i in zip(batch["text"].to_pylist(), ids)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 5, kinds)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            )

    return texts(docs).mapInArrow(compute, OUTPUT)


def restored(form: Column, output: Column) -> Column:
    """The original text. Only the markers put in by ``fill_in_middle`` stand in a rearranged text."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)  # the first part is the empty one before the first marker
    return (
        F.when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
        .when(form == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
        .otherwise(output)
    )
