"""Toxicity features by hand, and the model by held-out accuracy. The insults are made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from liftwatch.llm import jobs
from liftwatch.llm.toxicity import NullToxicityModel, calibrate, fit_toxicity
from liftwatch.llm.toxicity_features import FEATURES, Lexicon, distinct_terms, features
from liftwatch.scratch import stored
from tests.llm import plain_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    corpus,
    make_prose,
    with_clashing_columns,
)

SLURS = ["grumblorp", "snarfulous", "quexling"]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def make_text(doc_id):
    return f"{make_prose(doc_id, 20)} {SLURS[doc_id % 3] if doc_id % 4 == 0 else ''} {make_prose(-doc_id, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data that includes many duplicates of one toxic text, plus edge-case rows and labels."""
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(100, 500)]
    duplicates = [
        (doc_id, f"{make_text(0)} harmless") for doc_id in range(1000, 1400, 4)
    ]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows + duplicates] + [
        (1, 0),
        (2, None),
        (None, 1),
        (4, 0),
    ] * 2
    return fit_toxicity(
        with_clashing_columns(corpus(spark, rows + duplicates + EDGE_CASE_ROWS)),
        labels(spark, label_rows),
        trees=5,
    )


def test_features_match_hand_computed_values():
    texts = pa.array(["idiot", "YOU utter m0ron!!! Grumblorps, grumblorp", "", "you"])
    lexicon = Lexicon(pa.array(["grumblorp", "grumbl-"]), np.array([[0.5, 0.25]]))
    rows = [
        dict(zip(FEATURES, row, strict=True))
        for row in features(texts, lexicon, np.zeros(4, int))
    ]
    assert rows[1] == pytest.approx(
        {
            "insult_density": 1 / 5,
            "word_density": 0.5**2 / 5,
            "strongest_word": 0.5,
            "second_word": 0,
            "stem_density": 2 * 0.25**2 / 5,
            "strongest_stem": 0.25,
            "second_stem": 0.25,
            "second_person_density": 1 / 5,
            "second_person_proximity": 1 / 2,
            "capital_rate": 4 / 32,
            "shouted_rate": 1 / 5,
            "exclamation_rate": 3 / 5,
            "punctuation_run_rate": 1 / 5,
            "obfuscation_rate": 1 / 5,
        }
    )
    assert rows[0]["second_person_proximity"] == 0 and not any(rows[2].values())


def test_distinct_terms_returns_normalized_words_and_stems():
    terms = distinct_terms(pa.array(["Looooser, l0ser", "", "«Quexling»"])).to_pylist()
    assert {(row["owner"], row["term"]) for row in terms} == {
        (0, "loser"),
        (2, "quexling"),
        (2, "quexli-"),
    }


def test_model_generalizes_to_new_texts_without_overfitting_to_duplicates(spark, model):
    rows = [(doc_id, f"{make_text(doc_id)} harmless") for doc_id in range(2000, 2200)]
    scores = model.score(corpus(spark, rows)).collect()
    assert [row.score >= 0.5 for row in scores] == [
        row.doc_id % 4 == 0 for row in scores
    ]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    documents = with_clashing_columns(
        corpus(spark, [*EDGE_CASE_ROWS, (4, make_text(4))])
    ).selectExpr("*", "'x' AS score")
    scores = dict(model.score(documents).select("text", "score").collect())
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered = model.drop_toxic(documents)
    assert filtered.schema == documents.schema and row_counts(
        filtered, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)
    assert model.score(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "marks", [[], [(4, 0)], [(4, 1)]], ids=["no labels", "only clean", "only toxic"]
)
def test_missing_class_yields_null_model_that_keeps_all_rows(spark, caplog, marks):
    documents = corpus(spark, EDGE_CASE_ROWS[:-1])
    model = fit_toxicity(documents, labels(spark, marks))
    assert isinstance(model, NullToxicityModel) and "teach nothing" in caplog.text
    assert set(row_counts(model.score(documents), "score")) == {(0,)}
    assert row_counts(model.drop_toxic(documents, threshold=0)) == row_counts(documents)


def test_features_and_scores_match_reference_implementation(spark, model):
    suffixes = [
        "",
        " YOU st0pid  SNARFULOUS looooser!!",
        " du\ngrumblorps? $hit f**k",
        " quexling, tú «Idiot» ##",
    ]
    rows = [
        (doc_id, make_text(doc_id) + suffixes[doc_id // 4 % 4])
        for doc_id in range(3000, 3048)
    ] + EDGE_CASE_ROWS[:-1]
    weights = dict(zip(model.lexicon.terms.to_pylist(), model.lexicon.weights[-1]))
    ref_features = {
        text: plain_toxicity.features(text or "", weights) for _, text in rows
    }
    actual = features(
        pa.array([text or "" for text in ref_features]),
        model.lexicon,
        np.full(len(ref_features), -1),
    )
    assert actual == pytest.approx(np.array(list(ref_features.values())))
    ref_scores = {
        text: plain_toxicity.score(model, values)
        for text, values in ref_features.items()
    }
    assert dict(
        model.score(corpus(spark, rows)).select("text", "score").collect()
    ) == pytest.approx(ref_scores)


def test_calibration_matches_isotonic_regression(spark):
    rng = random.Random(0)
    scored = [
        (raw, int(rng.random() < raw**2))
        for raw in (rng.randrange(40) / 40 for _ in range(500))
    ]
    calibrator = calibrate(
        spark.createDataFrame(scored, "raw double, label int"), stored
    )
    expected = plain_toxicity.isotonic_fit(
        [*scored, *((step / 10, step / 10) for step in range(11))]
    )
    assert {raw: calibrator.predict(raw) for raw in expected} == pytest.approx(expected)


def test_lexicon_retains_all_predictive_terms(spark):
    def make_word(index):
        return (
            "".join(
                "bcdfghjklmnpqrstvwxz"[index // 20**position % 20]
                for position in range(4)
            )
            + "a"
        )

    slurs = sorted(
        {slur for slur in map(make_word, range(30_000)) if len(set(slur)) > 3}
    )
    toxic_rows = [
        (doc_id, " ".join(random.Random(doc_id).sample(slurs, len(slurs))))
        for doc_id in range(10)
    ]
    rows = toxic_rows + [(doc_id, make_prose(doc_id, 10)) for doc_id in range(10, 100)]
    training_labels = labels(spark, ((doc_id, int(doc_id < 10)) for doc_id, _ in rows))
    model = fit_toxicity(corpus(spark, rows), training_labels, trees=1)
    assert len(slurs) > 25_000 and sorted(model.lexicon.terms.to_pylist()) == slurs


def test_held_out_accuracy_and_calibration(spark, large_data):
    scored = jobs.toxicity_scores(spark, large_data).join(
        spark.read.parquet(f"{large_data}/labels.parquet"), "doc_id"
    )
    held_out = scored.where("held_out").toPandas()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.02
    assert set(held_out.doc_id).isdisjoint(
        row.doc_id for row in jobs.training_labels(spark, large_data).collect()
    )
