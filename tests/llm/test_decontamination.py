import re

from moneyweave.llm.decontamination import benchmark_matches, drop_contaminated
from tests.llm.conftest import prose

ITEMS = [(i, prose(100 + i, 20 + 3 * i)) for i in range(12)]


def plain_similarity(item, text):
    """The greatest share of the item's five-word shingles in any window as long as the item."""
    a, b = (re.findall(r"\w+", t.lower()) for t in (item, text))
    shingles = {tuple(a[i : i + 5]) for i in range(len(a) - 4)}
    starts = range(max(1, len(b) - len(a) + 1))
    return max(len({tuple(b[s + k : s + k + 5]) for k in range(len(a) - 4)} & shingles) for s in starts) / len(shingles)


def test_planted_items_are_found_and_clean_documents_left(spark, documents):
    benchmark = spark.createDataFrame([*ITEMS, (50, "too short"), (51, None), (0, ITEMS[0][1])], "item_id long, text string")
    around = prose(1, 60)
    edited = ITEMS[11][1].split()
    edited[25] = "other"
    rows = [
        (1, f"{around} {ITEMS[3][1]} {prose(2, 60)}"),
        (2, f"{around}\n{ITEMS[4][1].upper().replace(' ', ', ')}!"),
        (3, " ".join(edited)),
        (4, around),
        (5, None),
        (6, ""),
        (7, " ".join(ITEMS[5][1].split()[:12]) + " " + around),
        (8, f"{ITEMS[0][1]} {ITEMS[1][1]} {ITEMS[0][1]}"),
        (8, f"{ITEMS[0][1]} {ITEMS[1][1]} {ITEMS[0][1]}"),
        (None, ITEMS[2][1]),
    ]
    docs = documents(*rows)
    for items_at_once in (20_000, 5):
        found = {(r["doc_id"], r["item_id"]) for r in benchmark_matches(docs, benchmark, items_at_once=items_at_once).collect()}
        assert found == {(1, 3), (2, 4), (3, 11), (8, 0), (8, 1), (None, 2)}
    expected = {(d, i) for d, text in rows if text for i, item in ITEMS if plain_similarity(item, text) >= 0.8}
    assert found == expected
    place = {r["item_id"]: r["first_word"] for r in benchmark_matches(docs.where("doc_id in (1, 8)"), benchmark).collect()}
    assert place == {3: 60, 0: 0, 1: 20}
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {4, 5, 6, 7}


def test_items_cut_off_at_the_end_are_found(spark, documents):
    items = [(i, prose(1000 + i, 24)) for i in range(300)]
    rows = [(i, " ".join(text.split()[:21]) + " " + prose(5000 + i, 30)) for i, text in items]
    found = benchmark_matches(documents(*rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i, _ in items}


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents((1, ITEMS[0][1]))
    assert benchmark_matches(docs.where("false"), benchmark).count() == 0
    assert benchmark_matches(docs, benchmark.where("false")).count() == 0
    assert drop_contaminated(docs, benchmark.where("false")).count() == 1


def test_items_that_share_an_id_or_have_none(spark, documents):
    one, two, three = prose(1, 30), prose(2, 30), prose(3, 45)
    benchmark = spark.createDataFrame([(1, one), (1, two), (None, three), (2, three), (None, None)], "item_id long, text string")
    docs = documents((1, two), (2, three), (3, f"{one} {two}"), (4, prose(4, 60)))
    found = [(r["doc_id"], r["item_id"]) for r in benchmark_matches(docs, benchmark).collect()]
    assert sorted(found, key=str) == sorted([(1, 1), (2, None), (2, 2), (3, 1)], key=str)
    assert [r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()] == [4]
