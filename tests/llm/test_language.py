"""Tests for language identification with a recurrent neural network."""

import numpy as np
import pyarrow as pa
import pytest

from mapstrata.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from mapstrata.llm.queries import language_predictions
from mapstrata.llm.recurrent import (
    PADDING_ID,
    Network,
    predict_position_probabilities,
    loss_and_gradient,
    init_network,
)
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

LABELLED_ROWS = [
    (n, generate_text(n, 40, lang), lang)
    for n, lang in enumerate(["en"] * 200 + ["de"] * 30 + ["el"] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_ROWS), n_steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*(param.astype(float) for param in init_network(4, 3, rng)))
    windows = rng.integers(97, 101, (7, 5))
    labels = rng.integers(3, size=5)
    windows[4:, 0] = PADDING_ID
    _, gradients = loss_and_gradient(network, windows, labels)
    for name, grad in gradients._asdict().items():
        delta = 1e-6 * rng.normal(size=grad.shape)
        perturbed = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            loss_and_gradient(net, windows, labels)[0] for net in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * delta).sum(), rel=1e-4
        )


def test_predictions_use_bidirectional_context_and_ignore_padding(model):
    def predict_first_position(token_ids):
        return predict_position_probabilities(
            model.network, np.array(token_ids)[:, None]
        )[0, :, 0]

    assert predict_first_position([*b"er", PADDING_ID, PADDING_ID]) == pytest.approx(
        predict_first_position(list(b"er"))
    )
    assert (
        predict_first_position(list(b"e thing")).argmax()
        != predict_first_position(list(b"einkeit")).argmax()
    )


def test_accuracy_on_held_out_sample_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample, "documents")
    }
    predictions = collect_rows(language_predictions(spark, sample.folder))
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.28 < len(held_out_correct) / len(predictions) < 0.38
    )
    assert np.mean(held_out_correct) > 0.98 and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_probabilities_reflect_entire_text(model):
    text = f"{generate_text(1, 2000, 'en')} {generate_text(2, 6000, 'de')}"
    probabilities = dict(zip(model.languages, model.probabilities(pa.array([text]))[0]))
    assert probabilities == pytest.approx({"en": 0.23, "de": 0.77, "el": 0}, abs=0.05)


def test_training_is_independent_of_ids_and_row_order(spark):
    renumbered = [(-n, text, lang) for n, text, lang in reversed(LABELLED_ROWS)]
    model_a, model_b = (
        train_language_model(documents(spark, rows), 30, n_steps=3)
        for rows in (LABELLED_ROWS, renumbered)
    )
    assert model_a.languages == ("de", "el", "en") and all(
        map(np.array_equal, model_a.network, model_b.network)
    )


def test_edge_case_rows(odd_docs, model):
    predictions = collect_rows(identify_languages(odd_docs, model))
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        row.guess == row.row == "own" for row in predictions
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (row.score > 0)
    filtered_df = filter_by_language(odd_docs, model, min_score=0.9, languages=("de",))
    assert filtered_df.columns == odd_docs.columns and EDGE_CASE_ROWS[2][1] in [
        row.text for row in collect_rows(filtered_df)
    ]
    assert not [
        row for row in collect_rows(filtered_df) if row.text == EDGE_CASE_ROWS[0][1]
    ]
    assert train_language_model(odd_docs, n_steps=2).languages == ("de", "en")


def test_empty_training_and_inference_input(no_docs, odd_docs, model):
    untrained = train_language_model(no_docs)
    assert {
        (row.lang_pred, row.score)
        for row in collect_rows(identify_languages(odd_docs, untrained))
    } == {("und", 0)}
    assert identify_languages(no_docs, model).count() == 0
