"""Tests for language identification on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from saleslake.llm import language
from saleslake.llm.language import (
    TrainingConfig,
    drop_rejected,
    predicted_language,
    train_language_model,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    sort_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# The classes are imbalanced; a 120-row sample must still include enough of each minority language.
LABELS = ["north"] * 900 + ["south"] * 50 + ["east"] * 50
TRAINING = TrainingConfig(sample_rows=120)


@pytest.fixture(scope="module")
def labelled(spark):
    return documents(
        spark, [(i, generate_text(i, 40, lang), lang) for i, lang in enumerate(LABELS)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, TRAINING)


def predict_languages(model, texts: list[str]) -> list[dict]:
    return model.predict(pa.array(texts)).to_pylist()


def test_predicts_language_of_unseen_texts(model):
    cases = [
        (generate_text(-i, 12, lang).upper(), lang)
        for i in range(1, 60)
        for lang in SYLLABLES
    ]
    predictions = predict_languages(model, [text for text, _ in cases])
    assert [pred["lang"] for pred in predictions] == [lang for _, lang in cases]
    assert not any(pred["rejected"] for pred in predictions)


def test_prediction_uses_full_text(model):
    text = generate_text(1, 2000, "south") + " " + generate_text(2, 9000, "east")
    assert predict_languages(model, [text])[0]["lang"] == "east"


def test_rejects_unknown_script(model):
    assert predict_languages(model, ["γλώσσα που κανείς δεν δίδαξε στο μοντέλο"])[0][
        "rejected"
    ]


def test_confidence_scores_are_calibrated(spark):
    # Two of the three labels share a language, so the model cannot beat chance between them.
    labels = ["east", "north", "north2"] * 150
    rows = [
        (i, generate_text(i, 30, lang.rstrip("2")), lang)
        for i, lang in enumerate(labels)
    ]
    predictions = predict_languages(
        train_language_model(documents(spark, rows[:300])), [r[1] for r in rows[300:]]
    )
    accuracy = np.mean(
        [pred["lang"] == lang for pred, lang in zip(predictions, labels[300:])]
    )
    assert np.mean([pred["score"] for pred in predictions]) == pytest.approx(
        accuracy, abs=0.12
    )


def test_training_is_invariant_to_partitioning_and_duplicates(labelled, model):
    retrained_model = train_language_model(
        labelled.union(labelled).repartition(5), TRAINING
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_balanced_sample_fits_byte_budget_without_truncating_texts(spark):
    lengths = {"north": 20, "south": 200, "east": 200}
    rows = [
        (i, generate_text(i, lengths[lang]), lang)
        for i, lang in enumerate(list(lengths) * 20)
    ]
    docs = documents(spark, [*rows, (99, generate_text("very long", 20_000), "north")])
    sample = language._balanced_sample(docs, TrainingConfig(sample_bytes=30_000))
    sizes = {lang: len("".join(texts).encode()) for lang, texts in sample.items()}
    assert 27_000 < sum(sizes.values()) <= 30_000
    assert len(sample["north"]) == 20 and sizes["south"] == pytest.approx(
        sizes["east"], rel=0.2
    )
    assert {text for texts in sample.values() for text in texts} < {
        row[1] for row in rows
    }


def test_handles_edge_case_rows(spark, model):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    rows_with_letters = [
        row for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    ]
    assert sort_by_id(drop_rejected(docs, model).collect()) == sort_by_id(
        [(*r, *CONFLICTING_COLUMNS) for r in rows_with_letters]
    )

    edge_case_model = train_language_model(docs)
    assert edge_case_model.languages == ("east", "north", "south")
    predictions_df = docs.where("doc_id < 4").select(
        predicted_language(spark, edge_case_model, col("text"))
    )
    assert [tuple(row[0]) for row in predictions_df.collect()] == [("und", 0, True)] * 4


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    empty_model = train_language_model(documents(spark, []))
    assert predict_languages(empty_model, ["word", "1"]) == [
        {"lang": "und", "score": 0, "rejected": False},
        {"lang": "und", "score": 0, "rejected": True},
    ]
    assert drop_rejected(documents(spark, []), empty_model).collect() == []
