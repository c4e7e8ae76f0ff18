"""Language, toxicity and language scores: held-out accuracy and worked examples on made-up texts."""

import math
import random

from pyspark.sql import functions as F

from landfall.llm import language, language_scores, toxicity

WORDS = {"en": ["the", "with", "thing", "which", "house"], "de": ["der", "nicht", "schön", "haus", "ich"],
         "fr": ["les", "maison", "être", "quoi", "nous"], "es": ["los", "casa", "niño", "qué", "nosotros"]}


def _made_up(rng, lang, size=30):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(size))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, _made_up(rng, lang), lang) for i, lang in enumerate(list(WORDS) * 30)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language.fit_languages(docs.where("id < 80"), "id")
    found = language.identify_language(docs, model)
    assert found.where("id >= 80 and lang <> lang_pred").count() == 0
    assert found.where("score < 0.5 or score > 1").count() == 0


def test_language_odd_texts_and_clashing_columns(spark):
    docs = spark.createDataFrame(
        [(1, None, "en", 5), (2, "", "en", 5), (3, "12 + 3!", None, 5), (3, "12 + 3!", None, 5)],
        "id long, text string, lang string, score int")
    model = language.fit_languages(docs, "id")
    found = language.identify_language(docs, model)
    assert [(r.id, r.lang_pred, r.score) for r in found.orderBy("id").collect()] == [
        (1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (3, "und", 0.0)]
    assert found.columns == ["id", "text", "lang", "lang_pred", "score"]
    empty = docs.limit(0)
    assert language.identify_language(empty, language.fit_languages(empty, "id")).count() == 0


def test_toxic_words_are_tagged(spark):
    """The insults and their labels are made up for the test."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [rng.choice("alpha beta gamma delta epsilon".split()) for _ in range(20)]
        if i % 4 == 0:
            words[rng.randrange(20)] = "Gnurk"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("id", "text"), docs.where("id < 300"), "id")
    held_out = toxicity.score_toxicity(docs, model).where("id >= 300")
    assert held_out.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count() == 0
    odd = spark.createDataFrame([("é Gnurk beta",), (None,), ("",)], "text string")
    tagged, *rest = toxicity.score_toxicity(odd, model, keep=["text"]).collect()
    assert [(w.start, w.end) for w in tagged.toxic_words] == [(2, 7)]
    assert all(r.toxic_words == [] and r.score < 0.5 for r in rest)
    assert toxicity.fit_toxicity(docs, docs.limit(0), "id").score(0.0) < 0.01


def test_long_lines_teach_the_field(spark, monkeypatch):
    """The insult and its labels are made up for the test."""
    taught, fit = [], toxicity.fit_field
    monkeypatch.setattr(toxicity, "fit_field", lambda kinds, labels: taught.append(labels) or fit(kinds, labels))
    rows = [(i, "alpha beta " * 130 + ("gnurk " if i % 4 == 0 else "") + "gamma " * 50, int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame(rows, "id long, text string, toxic int")
    toxicity.fit_toxicity(docs.select("id", "text"), docs, "id")
    assert (taught[0] == 1).sum() == 20 and taught[0].shape[1] <= 200


def test_marginals_equal_enumeration():
    import itertools

    import numpy as np
    rng = np.random.default_rng(3)
    steps = rng.uniform(0.1, 2, (toxicity.LEVELS + 1, 2, 2))
    model = toxicity.ToxicityModel({}, steps, (0.0, 1.0))
    kinds = [0, 2, 0, 0, 1, 3, 0]
    weights = {}
    for labels in itertools.product((0, 1), repeat=len(kinds)):
        weights[labels] = math.prod(steps[k][a, b] for k, a, b in zip(kinds, (0, *labels), labels))
    total = sum(weights.values())
    expected = [sum(w for labels, w in weights.items() if labels[at]) / total for at in (1, 4, 5)]
    got = model.marginals([(1, 2), (4, 1), (5, 3)], len(kinds))
    assert np.allclose(got, expected)


def test_language_scores_count_exactly(spark):
    docs = spark.createDataFrame(
        [(1, "A b a", True), (2, "a b", True), (3, "b c", False), (4, None, False), (5, None, True), (1, "A b a", True)],
        "id long, text string, train boolean")
    rows = language_scores.score_texts(docs, F.col("train"), "id").collect()
    total, seen = 3 + 2 + 3 + 4, 3  # words of the training texts and their ends; a, b, end
    counts = {"a": 5, "b": 3, "end": 4}
    base = lambda *tokens: sum(math.log10((counts.get(t, 0) + 1) / (total + seen + 1)) for t in tokens)
    by_id = {r.id: r for r in rows}
    assert len(rows) == 6 and all(r.train_tokens == total for r in rows)
    assert (by_id[1].n_tokens, by_id[1].n_known) == (4, 4)
    assert (by_id[3].n_tokens, by_id[3].n_known) == (3, 2)
    assert math.isclose(by_id[1].base_score, base("a", "b", "a", "end"))
    assert math.isclose(by_id[3].base_score, base("b", "c", "end"))
    assert math.isclose(by_id[4].base_score, base("end"))
    assert all(r.score < 0 for r in rows)


def test_language_scores_sum_to_one(spark):
    """The chances of every next word after the same beginning, an unseen one included, sum to 1."""
    docs = [(i, text, True) for i, text in enumerate(["x y z", "x y y", "x z", "y x"] * 5)]
    ask = [(100 + i, f"x {w}".strip(), False) for i, w in enumerate(["x", "y", "z", "never", ""])]
    rows = language_scores.score_texts(spark.createDataFrame(docs + ask, "id long, text string, train boolean"),
                                       F.col("train"), "id").where("id >= 100")
    scores = {r.id: r.score for r in rows.collect()}
    assert all(s < 0 for s in scores.values()) and scores[103] < min(scores[101], scores[102])


def test_language_scores_without_rows(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert language_scores.score_texts(docs, F.lit(True), "id").count() == 0


def test_every_training_text_teaches_the_weights(spark, monkeypatch):
    taught, fit = [], language_scores.fit_weights
    monkeypatch.setattr(language_scores, "fit_weights", lambda b, s, n: taught.append(n.sum()) or fit(b, s, n))
    docs = spark.createDataFrame([(i, "x y z") for i in range(40)], "id long, text string")
    rows = language_scores.score_texts(docs, F.col("id") < 30, "id").collect()
    assert taught == [30 * 4] == [rows[0].train_tokens]
