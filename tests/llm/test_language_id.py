import zlib

import numpy as np
import pytest

from rackledger.llm import gru
from rackledger.llm.corpus import read_table
from rackledger.llm.language_id import (
    WINDOW_BYTES,
    LanguageIdModel,
    identify_languages,
    train_language_id_model,
)
from rackledger.llm.queries import document_languages
from tests.comparing import records, to_sorted_tuples
from tests.llm.corpus_builder import EDGE_CASE_ROWS, documents, generate_text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"rising": ["abc", "def", "ghi"], "falling": ["cba", "fed", "ihg"]}


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rows = [
        (seed, generate_text(100, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "rising"),
        (None, "123", "numbers"),
        (None, "abc", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows) -> LanguageIdModel:
    return train_language_id_model(
        documents(spark, training_rows, LABELLED_SCHEMA), steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.Weights.random(3, 2, rng))
    )
    windows, _ = gru.split_into_windows([b"\0\1\2\1\0\2\2", b"\2\0"], 5)
    labels = rng.integers(2, size=windows.shape)

    def compute_loss() -> float:
        label_probs = np.take_along_axis(
            gru.predict_probabilities(weights, windows), labels[:, None], axis=1
        )[:, 0]
        return -np.log(label_probs[windows != gru.PADDING]).mean()

    for param, gradient in zip(
        weights, gru.compute_gradients(weights, windows, labels)
    ):
        for idx in np.ndindex(*np.minimum(param.shape, 3)):
            base_loss = compute_loss()
            param[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-5
            )


def test_labels_every_byte_and_predicts_from_full_text(spark, model):
    prefix = generate_text(20_000, 1, SYLLABLES["falling"])
    body = generate_text(60_000, 2, SYLLABLES["rising"])
    (row,) = records(
        identify_languages(
            documents(spark, [(1, f"{prefix} {body}")]), model, with_spans=True
        )
    )
    assert model.languages == ("falling", "rising")
    assert row["lang_pred"] == "rising" and row["score"] == pytest.approx(
        0.75, abs=0.03
    )
    labels = np.repeat(
        [span["lang"] for span in row["spans"]],
        [span["length"] for span in row["spans"]],
    )
    assert (
        labels == np.repeat(["falling", "rising"], [len(prefix) + 1, len(body)])
    ).mean() > 0.99


def test_scores_match_bytewise_reference_gru(spark, model):
    def iter_hidden_states(window: bytes, inputs, recurrent):
        state = np.zeros(recurrent.shape[-1])
        for byte in window:
            reset, update = (
                (1 + softsign(inputs[gate, byte] + state @ recurrent[gate])) / 2
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * softsign(
                inputs[2, byte] + reset * (state @ recurrent[2])
            )
            yield state

    def softsign(value):
        return value / (1 + abs(value))

    def iter_byte_probs(text: bytes):
        inputs, recurrent, outputs = model.weights
        for window in (
            text[start : start + WINDOW_BYTES]
            for start in range(0, len(text), WINDOW_BYTES)
        ):
            backward_states = list(
                iter_hidden_states(window[::-1], inputs[1], recurrent[1])
            )[::-1]
            for h_forward, h_backward in zip(
                iter_hidden_states(window, inputs[0], recurrent[0]), backward_states
            ):
                exp_logits = np.exp(outputs[0] @ h_forward + outputs[1] @ h_backward)
                yield exp_logits / exp_logits.sum()

    rows = [
        (n_words, generate_text(n_words, n_words, ["abc", "fed", "é🙂"]))
        for n_words in (1, 5, 9, 40, 200)
    ]
    padded = {
        doc_id: text.encode()
        + bytes([gru.PADDING]) * (-len(text.encode()) % WINDOW_BYTES)
        for doc_id, text in rows
    }
    pooled = {
        doc_id: np.mean(
            list(iter_byte_probs(padded[doc_id]))[: len(text.encode())], axis=0
        )
        for doc_id, text in rows
    }
    assert to_sorted_tuples(identify_languages(documents(spark, rows), model)) == [
        (doc_id, model.languages[mean.argmax()], pytest.approx(mean.max(), abs=1e-4))
        for doc_id, mean in pooled.items()
    ]


def test_training_samples_from_entire_long_document(spark):
    alphabets = {"first": ["ab", "cd", "ef", "gh"], "second": ["ij", "kl", "mn", "op"]}
    labelled_rows = [
        (0, " ".join(generate_text(3000, 0, list(part)) for part in parts), lang)
        for lang, parts in alphabets.items()
    ]
    trained_model = train_language_id_model(
        documents(spark, labelled_rows, LABELLED_SCHEMA), steps=40
    )
    rows = [
        (lang, generate_text(50, 1, list(part)))
        for lang, parts in alphabets.items()
        for part in parts
    ]
    predictions = to_sorted_tuples(
        identify_languages(
            documents(spark, rows, "doc_id string, text string"), trained_model
        )
    )
    assert all(
        lang == lang_pred and score > 0.9 for lang, lang_pred, score in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (20, "12 ½ … 🙂")]
    predictions = to_sorted_tuples(identify_languages(documents(spark, rows), model))
    undetermined = [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ]
    assert undetermined == [(None, 0), (1, 0), (2, 0), (3, 0), (20, 0)]
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_tie_resolves_to_first_language(spark, model):
    uniform_model = LanguageIdModel(
        model.languages, gru.Weights(*map(np.zeros_like, model.weights))
    )
    assert to_sorted_tuples(
        identify_languages(documents(spark, [(1, "abc")]), uniform_model)
    ) == [(1, "falling", 0.5)]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "abc", "only")], ("only", 1))]
)
def test_fewer_than_two_languages_need_no_training(spark, rows, expected):
    trained_model = train_language_id_model(documents(spark, rows, LABELLED_SCHEMA))
    assert to_sorted_tuples(
        identify_languages(documents(spark, [(1, "xyz")]), trained_model)
    ) == [(1, *expected)]


def test_training_ignores_row_order_and_duplicates(spark, training_rows):
    first_model, second_model = (
        train_language_id_model(
            documents(spark, rows, LABELLED_SCHEMA), sample_rows=15, steps=2
        )
        for rows in (training_rows, training_rows[::-1] * 2000)
    )
    assert all(map(np.array_equal, first_model.weights, second_model.weights))


def test_identifies_language_of_held_out_sample_documents(spark, sample):
    labels_df = read_table(spark, sample, "documents").select("doc_id", "lang")
    rows = records(document_languages(spark, sample).join(labels_df, "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        >= 0.98
    )
