import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from moneyweave.llm.byte_bpe import PATTERN, PerfectHash, decode_documents, encode_documents, merge_bytes, read_ranks
from moneyweave.llm.token_store import WordIds, read_token_files, write_token_files

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["Hello world, it's 2024!", "  two  spaces \n\n", "日本語 🎉", "x" * 3000, "a b\x1cc <|endoftext|>", "Él façade naïve", None, ""]


@pytest.fixture(scope="module")
def entries():
    return read_ranks(RANKS)


def ids_of(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def test_perfect_hash_has_one_slot_per_entry(entries):
    table = PerfectHash(entries)
    assert sorted(table.slots) == list(range(len(entries)))
    assert all(table.get(entry) == rank for rank, entry in enumerate(entries))
    assert table.get(b"surely no entry") == -1
    assert PerfectHash([]).get(b"a") == -1


def test_merges_match_the_public_encoder(entries):
    ranks = {entry: rank for rank, entry in enumerate(entries)}
    public = tiktoken.Encoding("test", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    for length in (1, 2, 3, 7, 30, 500):
        text = "".join(rng.choice("abe éß1!") for _ in range(length))
        if text.encode() not in ranks:
            assert merge_bytes(text.encode(), ranks) == public.encode_ordinary(text)


def test_documents_encode_and_decode(documents, entries):
    public = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks={entry: rank for rank, entry in enumerate(entries)}, special_tokens={}
    )
    docs = documents(*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id"))
    rows = decode_documents(encode_documents(docs, RANKS), RANKS).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert ids_of(row) == public.encode_ordinary(text) and bytes(row["text"]).decode() == text
    assert encode_documents(docs.where("false"), RANKS).count() == 0


def test_words_encode_like_whole_texts():
    with open(WORDS, encoding="utf-8") as lines:
        definition = lines.read()
    whole, words = Tokenizer.from_str(definition), WordIds(definition)
    assert words.cuts_western
    rng = random.Random(2)
    signs = ["'s", "'LL", "'", "Ab", "the", "7", "42", "!?", "|", "<|", "<|endoftext|>", "é", "e\u0301", "\u0301", "ß", "À", "ÿ", "×", "ª", "œ", "Σ", "İ", "日", "_", "\x00", "\x7f"]
    spaces = [" ", "\n", "\t", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u202f", "\u3000", "\u200b"]
    for _ in range(3000):
        text = "".join(rng.choice(signs if rng.random() < 0.8 else spaces) for _ in range(rng.randint(1, 12)))
        ids = np.frombuffer(words.encode(text, 1), f"<u{words.width}").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids + [1], repr(text)


def test_token_files_return_every_document_in_order(spark, documents, tmp_path):
    whole = Tokenizer.from_file(WORDS)
    texts = TEXTS + [f"text number {i} of many" for i in range(2500)]
    docs = documents(*enumerate(texts))
    write_token_files(docs, WORDS, str(tmp_path / "tokens"))
    start = 0
    rows = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    for row in rows:
        assert ids_of(row) == whole.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids_of(row)))
        start += row["n_tokens"]
    few = read_token_files(spark, str(tmp_path / "tokens"), [3, 2000, 99999]).collect()
    assert {r["doc_id"]: r["start"] for r in few} == {i: rows[i]["start"] for i in (3, 2000)}


def test_token_files_of_odd_tables(spark, documents, tmp_path):
    docs = documents((None, "no id"), (2, "same"), (2, "same"), (1, None))
    write_token_files(docs, WORDS, str(tmp_path / "odd"))
    rows = sorted((r["start"], r["doc_id"], r["n_tokens"]) for r in read_token_files(spark, str(tmp_path / "odd")).collect())
    assert rows == [(0, None, 3), (3, 1, 1), (4, 2, 2), (6, 2, 2)]
    write_token_files(docs.where("false"), WORDS, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
