import random

import numpy as np

from moneyweave.llm import language, quality, toxicity
from tests.llm.conftest import prose

# Words of two made-up languages.
LANGUAGES = {"aa": "tolo miri kanu seba rulo nemi".split(), "bb": "strek vlomp grask dwirn plusk knarf".split()}


def sentence(lang, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(LANGUAGES[lang]) + rng.choice(["", "s", "en"]) for _ in range(n))


def test_language_of_held_out_texts(documents):
    rows = [(i, sentence(lang, 20, i), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language.train(documents(*rows, (900, None, "aa"), (901, "12 34", "bb"), (902, "tolo", None)))
    new = documents(*[(i, sentence(lang, 12, 500 + i)) for i, lang in enumerate(["aa", "bb"] * 20)], (90, None), (91, "12 ½ ² !"), (92, ""))
    found = {r["doc_id"]: r for r in language.identify(new, model).collect()}
    assert sum(found[i]["lang_pred"] == ["aa", "bb"][i % 2] for i in range(40)) >= 38
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 and found[i]["rejected"] for i in (90, 91, 92))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    untaught = language.train(new.where("false"))
    assert {r["lang_pred"] for r in language.identify(new, untaught).collect()} == {"und"}
    assert language.identify(new.where("false"), model).count() == 0


def test_a_rare_language_is_learned_beside_a_common_one(documents):
    rows = [(i, sentence("aa", 20, i), "aa") for i in range(2000)] + [(3000 + i, sentence("bb", 20, i), "bb") for i in range(30)]
    model = language.train(documents(*rows), texts_per_language=40)
    assert model.languages == ["aa", "bb"]
    assert sum(model.predict(sentence("bb", 15, 900 + i))[0] == "bb" for i in range(20)) >= 18


def test_long_texts_are_read_whole_in_pieces():
    model = language.fit([(*language.profile(sentence(lang, 20, i)), lang) for i, lang in enumerate(["aa", "bb"] * 20)])
    text = sentence("aa", 1000, 1) + " " + sentence("bb", 400_000, 2)
    assert len(text) > language.AT_ONCE and model.predict(text)[0] == "bb"


def toxic_rows(n, first=0):
    """Invented texts: every third insults with an inflected made-up word."""
    rows, labels = [], []
    for i in range(first, first + n):
        bad = i % 3 == 0
        words = prose(i, 40).split()
        if bad:
            words[10:10] = ["du", "zworbel" + random.Random(i).choice(["en", "te", "ig"])] * 2
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    return rows, labels


def test_toxicity_of_held_out_texts(spark, documents):
    rows, labels = toxic_rows(240)
    table = spark.createDataFrame([*labels, (5, None), (None, 1), (9999, 1), labels[0]], "doc_id long, toxic int")
    model = toxicity.train(documents(*rows, (700, None)), table)
    assert "zworb~" in model.lexicon
    new, truth = toxic_rows(60, first=1000)
    docs = documents(*new, (1, None), (2, ""), (3, "You idiot"))
    scores = {r["doc_id"]: r["score"] for r in model.score(docs).collect()}
    assert sum((scores[i] >= 0.7) == bool(t) for i, t in truth) >= 57
    assert len(scores) == 63 and all(0 <= s <= 1 for s in scores.values()) and scores[1] < 0.7
    left = toxicity.drop_toxic(docs, table.where("false"))
    assert left.count() == 63 and left.columns == docs.columns


def test_text_features_of_disguised_insults():
    marks = toxicity.TermMarks(frozenset(toxicity.INSULTS))
    found = dict(zip(toxicity.FEATURES, toxicity.text_features("You are an 1d10t! REALLY.", marks)))
    assert found["disguised_terms"] > 0 and found["addressed"] > 0 and found["capitals"] == 0.2
    assert toxicity.text_features(" \n", marks) == [0.0] * len(toxicity.FEATURES)


def test_quality_of_held_out_texts(spark, documents):
    def text(i):
        return prose(i, 60) + "." if i % 2 else " ".join([prose(i, 1)] * 60)

    docs = documents(*[(i, text(i)) for i in range(300)], (900, None), (901, ""), (None, "x y"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(3, None), (None, 1)], "doc_id long, quality int")
    pages = spark.createDataFrame([(i, f"https://h{i % 3}.example.com/{i}") for i in range(0, 300, 4)] + [(None, "x"), (4, None)], "doc_id long, url string")
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, pages, labels).collect()}
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(100, 300)) >= 195
    level = quality.quality_scores(docs, pages.where("false"), labels.where("false")).collect()
    assert {r["score"] for r in level} == {0.5}
    assert quality.quality_scores(docs.where("false"), pages, labels).count() == 0


def test_co_training_learns_from_every_unlabelled_row(spark):
    random_rows = np.random.default_rng(3)
    x = {v: random_rows.normal(size=(500, 2)) for v in ("text", "page")}
    table = spark.createDataFrame(
        [(i, a.tolist(), b.tolist()) for i, (a, b) in enumerate(zip(x["text"], x["page"]))],
        "doc_id long, text_view array<double>, page_view array<double>",
    ).repartition(7)
    weights = {"text": np.array([5.0, 0.0, 0.1]), "page": np.array([0.0, -4.0, 0.0])}
    lessons = [quality.next_lesson(table, weights, [], 0.2)]
    given = quality.taught(x, lessons)
    for teacher, pupil in quality.PUPIL.items():
        order = np.argsort(quality.margin(x[teacher], weights[teacher]))
        assert set(order[:49]) <= set(np.flatnonzero(given[pupil] == 0)) <= set(order[:51])
        assert set(order[-49:]) <= set(np.flatnonzero(given[pupil] == 1)) <= set(order[-51:])
    later = quality.taught(x, lessons + [quality.next_lesson(table, weights, lessons, 0.2)])
    assert all((later[v][given[v] >= 0] == given[v][given[v] >= 0]).all() for v in x)
    assert all(75 <= (later[v] >= 0).sum() - 100 <= 85 for v in x)
    sums = quality.taught_moments(table, weights, lessons)
    for v, label in given.items():
        assert np.allclose(sums[v], quality.moments(x[v][label >= 0], label[label >= 0], weights[v]))
    none = quality.taught_moments(table.where("false"), weights, lessons)
    assert not none["text"].any() and not none["page"].any()


def test_a_view_learns_from_the_other_what_no_label_says(spark):
    # The labelled rows say nothing about the text's second value; only unlabelled ones show that it matters.
    random_rows = np.random.default_rng(5)
    truth = random_rows.integers(0, 2, 2000)
    page = (2.0 * truth - 1)[:, None] + random_rows.normal(size=(2000, 1)) * 0.3
    text = np.column_stack([random_rows.normal(size=2000), 2.0 * truth - 1])
    unknown = spark.createDataFrame(list(zip(text.tolist(), page.tolist())), "text_view array<double>, page_view array<double>")
    known = {"text": np.zeros((40, 2)), "page": page[:40]}
    weights = quality.co_train(unknown, known, truth[:40], rounds=2, share=0.2)
    assert ((quality.margin(text, weights["text"]) > 0) == truth).mean() > 0.97


def test_a_view_that_knows_nothing_teaches_nothing(spark):
    # Nine of ten rows are good and the page says nothing, so all that it could teach is that every row is good.
    random_rows = np.random.default_rng(6)
    truth = (random_rows.random(2000) < 0.9).astype(int)
    page, text = random_rows.normal(size=(2000, 1)) * 0.1, (2.0 * truth - 1)[:, None] + random_rows.normal(size=(2000, 1)) * 0.2
    unknown = spark.createDataFrame(list(zip(text.tolist(), page.tolist())), "text_view array<double>, page_view array<double>")
    weights = quality.co_train(unknown, {"text": text[:200], "page": page[:200]}, truth[:200], rounds=2, share=0.2)
    assert ((quality.margin(text, weights["text"]) > 0) == truth).mean() > 0.98


def test_logistic_regression_separates():
    x = np.random.default_rng(1).normal(size=(400, 3))
    y = (x[:, 0] - 2 * x[:, 1] > 0.5).astype(int)
    w = quality.fit_logistic(x, y)
    assert ((quality.margin(x, w) > 0) == y).mean() > 0.97
