import hashlib
import random

import pytest
import xxhash

from moneyweave.llm.components import connected_components
from moneyweave.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from moneyweave.llm.simhash_dedup import (
    block_masks,
    drop_near_duplicates,
    fingerprint,
    fingerprint_links,
    link_bucket,
    near_duplicates,
)
from tests.llm.conftest import prose


def roots_of(nodes, links):
    """The smallest node reachable from each, by plain search."""
    near = {n: set() for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    roots = {}
    for node in sorted(nodes):
        ahead = [node]
        while ahead:
            n = ahead.pop()
            if n not in roots:
                roots[n] = node
                ahead += near[n]
    return roots


def test_exact_groups_with_nulls_and_case(documents):
    docs = documents((1, "The Cat"), (2, "the cat"), (3, "THE CAT"), (4, None), (5, ""), (6, "É"), (7, "é"), (None, "the cat"))
    found = {r["doc_id"]: r for r in exact_duplicates(docs).collect()}
    assert {i: r["keep_id"] for i, r in found.items()} == {1: 3, 2: 3, 3: 3, None: 3, 4: 5, 5: 5, 6: 6, 7: 7}
    assert [i for i, r in found.items() if r["kept"]] == [i for i in found if i in (3, 5, 6, 7)]
    assert found[1]["group_size"] == 4 and found[6]["group_size"] == 1
    assert found[1]["text_sha256"] == hashlib.sha256(b"the cat").hexdigest()
    smallest = {r["doc_id"]: r["keep_id"] for r in exact_duplicates(docs, keep="smallest").collect()}
    assert smallest[3] == 1 and smallest[5] == 4


def test_exact_groups_over_many_runs_and_batches(spark, documents):
    rows = [(i, f"text {i % 1700}" if i % 3 else "copied everywhere") for i in range(6000)]
    docs = documents(*rows).repartition(20)
    found = exact_duplicates(docs, fan_in=2).collect()
    largest = {text: i for i, text in rows}
    sizes = {text: sum(t == text for _, t in rows) for text in ("copied everywhere", "text 1")}
    assert len(found) == len(rows)
    assert all(r["keep_id"] == largest[rows[r["doc_id"]][1]] for r in found)
    assert {r["group_size"] for r in found if r["doc_id"] % 3 == 0} == {sizes["copied everywhere"]}
    assert sum(r["kept"] for r in found) == len(largest)


def test_drop_exact_duplicates_thins_repeated_rows(documents):
    docs = documents((1, "a"), (2, "A"), (2, "A"), (3, "b"), (3, "c"), (4, None))
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["text"] or "") for r in left.collect()) == [(2, "A"), (3, "b"), (3, "c"), (4, "")]


def test_empty_tables(spark, documents):
    empty = documents((1, "a")).where("false")
    assert exact_duplicates(empty).count() == 0
    assert near_duplicates(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
    with pytest.raises(ValueError):
        exact_duplicates(empty, keep="middle")


def slow_fingerprint(text, n):
    words = text.translate({i: i + 32 for i in range(65, 91)}).split(" ")
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_matches_a_plain_count():
    for text in ("One", "One two", "One two three", prose(1, 40), "Ünï Çode ÀB c", "a b " * 50 + "c"):
        assert fingerprint(text, 3) % (1 << 64) == slow_fingerprint(text, 3)
    assert fingerprint(" \t\n", 3) == 0 == fingerprint("", 3)
    assert fingerprint("a b", 3) == fingerprint("A b\n", 3)


def test_every_pair_within_the_radius_shares_a_bucket():
    masks = block_masks(2, 8)
    assert len(masks) == 28
    for a, b in [(0, 63), (0, 1), (7, 8), (31, 32), (62, 63)]:
        assert any(not mask & (1 << a | 1 << b) for mask in masks)


def test_links_join_what_all_pairs_would(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(40):
        v = rng.getrandbits(64)
        for _ in range(12):
            values.add(v - (1 << 64) if v >> 63 else v)
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) if rng.random() < 0.7 else 7 << rng.randrange(60)
    values = sorted(values)
    pairs = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r["a"], r["b"]) for r in fingerprint_links(table, 2).collect()]
    assert roots_of(values, links) == roots_of(values, pairs)
    assert roots_of(values, list(link_bucket(values, 2))) == roots_of(values, pairs)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(1, i) for i in range(2, 60)] + [(59, 60)]
    links = spark.createDataFrame([(b, a) for a, b in chain] + star + star[:5], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == roots_of({n for link in chain + star for n in link}, chain + star)


def test_near_duplicate_groups(documents):
    base = prose(5, 400)
    near = base.replace(base.split()[200], "changed", 1)
    docs = documents((9, base), (4, base.upper()), (7, near), (2, prose(6, 300)), (5, None), (6, " \n"), (None, base))
    found = {r["doc_id"]: r for r in near_duplicates(docs, max_distance=8, blocks=12).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == {9: 4, 4: 4, 7: 4, None: 4, 2: 2, 5: 5, 6: 5}
    assert found[5]["fingerprint"] == "0" * 16 and len(found[9]["fingerprint"]) == 16
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {2, 4, 5} <= {r["doc_id"] for r in left.collect()} <= {2, 4, 5, 7}


def test_repeated_rows_and_rows_without_an_id_keep_one(documents):
    near = prose(1, 400)
    rows = [(None, "abc"), (None, "abc"), (None, "ABC"), (1, near), (1, near), (2, near + " end"), (None, near), (3, prose(2, 50))]
    exact = drop_exact_duplicates(documents(*rows)).select("doc_id", "text").collect()
    assert sorted((r["text"].lower(), r["doc_id"]) for r in exact) == sorted([
        ("abc", None), (near, 1), (near + " end", 2), (rows[-1][1], 3)])
    left = drop_near_duplicates(documents(*rows), max_distance=6).select("doc_id", "text").collect()
    assert sorted((r["text"].lower(), r["doc_id"]) for r in left) == sorted([("abc", None), (near, 1), (rows[-1][1], 3)])
