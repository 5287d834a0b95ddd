"""Fill-in-the-middle texts, centroid clusters and tokenizer-based quality rules."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from moneyweave.llm import queries
from moneyweave.llm.clustering import centroid_clusters
from moneyweave.llm.fertility import fertility_rules, main_script, read_vocabularies, repeated_words
from moneyweave.llm.fill_in_middle import BoundaryIndex, fill_in_middle, restored
from tests.llm.conftest import prose


def test_boundary_index_finds_every_character():
    pick = random.Random(3)
    for error, block in ((1, 3), (5, 64), (100, 4096)):
        for n in (0, 1, 2, 300, 5000):
            text = "".join(pick.choice("aé日😀" if i // 700 % 2 else "ab ") for i in range(n))
            index = BoundaryIndex(text.encode(), error, block)
            assert index.characters == n
            assert index.offsets(list(range(n + 1))) == [len(text[:i].encode()) for i in range(n + 1)]


def expected_arrangement(doc_id, text):
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_rebuilt(documents):
    rows = [(i, prose(i, i % 40) + "é<😀" * (i % 3)) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "one <M> two"), (903, "<P"), (904, "\n\t \0 x"), (905, "日本 " * 200_000), (5, rows[5][1])]
    found = fill_in_middle(documents(*rows)).withColumn("back", restored(queries.F.col("form"), queries.F.col("output"))).collect()
    assert len(found) == len(rows) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    texts = {i: t or "" for i, t in rows}
    for r in found:
        text = texts[r["doc_id"]]
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected_arrangement(r["doc_id"], text)
        assert r["back"] == text and r["n"] == len(text)
    assert fill_in_middle(documents((None, "some text"), (None, "some text"))).distinct().count() == 1
    assert fill_in_middle(documents()).count() == 0


def expected_clusters(rows, clusters, rounds):
    """Plain k-means over (vec_id, whole numbers)."""
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    places = [list(v) for _, v in rows[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), k) for k, p in enumerate(places))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in rows]
        for k in set(near):
            members = [v for (_, v), c in zip(rows, near) if c == k]
            places[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)) for i, v in rows]
    return sorted((i, c, d, tuple(places[c])) for i, d, c in found)


@pytest.mark.parametrize("clusters", [1, 2, 9, 500])
def test_clusters_equal_plain_search(spark, clusters):
    pick = random.Random(clusters)
    rows = [(i, [pick.gauss(i % 5, 0.4) for _ in range(4)]) for i in range(240)]
    rows += [(300 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(60)] + [(7, rows[7][1])]  # copies and a repeated row
    odd = [(400, None), (401, [1.0, 2.0]), (402, [1.0, None, 1.0, 1.0]), (403, [1.0, float("nan"), 1.0, 1.0]),
           (404, [1.0, float("-inf"), 1.0, 1.0]), (405, [1e30, 0.0, 0.0, 0.0]), (406, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int")
    found = centroid_clusters(table, clusters, rounds=3, components=4).collect()
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows]
    expected = expected_clusters(whole, clusters, 3)
    assert sorted((r["vec_id"], r["cluster"], r["distance"], tuple(r["centroid"])) for r in found) == expected
    assert {r["inertia"] for r in found} == {sum(d for _, _, d, _ in expected)}
    sums = Counter()
    for _, c, d, _ in expected:
        sums[c] += d
    assert all(r["cluster_inertia"] == sums[r["cluster"]] for r in found)


def test_no_usable_vectors(spark):
    empty = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    assert centroid_clusters(empty).collect() == []


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return read_vocabularies(f"{folder}/piece_bpe_32k.model", f"{folder}/byte_bpe_multi_50k.tiktoken")


def test_repeated_words_by_plain_search():
    pick = random.Random(5)
    for n in range(60):
        words = [pick.choice("abc") for _ in range(n)]
        runs = [tuple(words[i : i + 3]) for i in range(n - 2)]
        held = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert repeated_words(words) == len(held)


def test_scripts():
    assert [main_script(t) for t in ("abc", "123", "привет, world", "日本語", "Straße", "")] == [
        "LATIN", None, "CYRILLIC", "CJK", "LATIN", None]


def test_quality_rules(spark, documents, vocabularies):
    texts = [(i, prose(i, 80), "en") for i in range(150)]
    pick = random.Random(9)
    garbled = "".join(chr(0x1100 + pick.randrange(250)) + (" " if i % 5 == 0 else "") for i in range(500))  # made-up damage
    odd = [(900, None), (901, ""), (902, "# a b\na b\n\n \na b\r\n"), (903, garbled, "en"), (904, "same words here " * 40, "en"),
           (905, prose(905, 60), "xx"), (None, prose(906, 70), "en"), (0, texts[0][1], "en"), (907, "ab " * 200_000, "en")]
    found = fertility_rules(documents(*texts, *odd), vocabularies).collect()
    assert len(found) == len(texts) + len(odd)
    rows = {r["doc_id"]: r for r in found}
    assert sum(rows[i]["kept"] for i in range(150)) >= 147
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [rows[900][c] for c in counts] == [rows[901][c] for c in counts] == [0] * 5
    assert [rows[902][c] for c in counts] == [7, 7, 1, 0, 6]
    assert all(rows[i]["base_failed"] and not rows[i]["kept"] for i in (900, 901, 902, 904, 907))
    assert not rows[903]["base_failed"] and not rows[903]["kept"] and rows[903]["byte_share"] > 0.5
    assert rows[905]["kept"] and rows[None]["kept"]  # too rare a language for a range of its own
    piece = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    ids = Counter(i for word in re.split(r"\s+", texts[3][1]) for i in piece.encode(word))
    shares = [n / sum(ids.values()) for n in ids.values()]
    assert rows[3]["entropy"] == pytest.approx(-sum(p * math.log2(p) for p in shares))
    assert fertility_rules(documents(), vocabularies).count() == 0


def test_registered_columns(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rules = queries.quality_rules(spark, folder)
    assert rules.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    whole = queries.fill_in_middle_round_trip(spark, folder)
    texts = queries.read_documents(spark, folder)
    assert whole.count() == texts.count() == rules.count()
    digests = texts.select(queries.F.sha2(queries.F.coalesce("text", queries.F.lit("")), 256).alias("restored_sha256"))
    assert whole.select("restored_sha256").exceptAll(digests).count() == 0
    clusters = queries.embedding_clusters(spark, folder)
    assert clusters.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
