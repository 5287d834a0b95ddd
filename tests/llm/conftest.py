import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id long, root long, digest string, words long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a document table from (doc_id, text) or (doc_id, text, lang) rows, with further columns of clashing names."""

    def build(*rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, "s", len(r[1] or ""), 1, 2, "x", 3) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return build


def prose(seed, n):
    """Made-up words for a test, the same for the same seed."""
    import random

    random = random.Random(seed)
    return " ".join("".join(random.choice("abcdefghijklmnoprstuv") for _ in range(random.randint(2, 9))) for _ in range(n))
