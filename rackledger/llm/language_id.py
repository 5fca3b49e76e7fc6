"""Language identification with a byte-level bidirectional recurrent network (Kocmi and Bojar, 2017).

Each text is split into windows. The network reads each window in both directions and classifies every byte, and the
per-byte probabilities are mean-pooled per document. Windows from all texts in a batch are processed together, so the
cost per byte is the same for one long text as for many short ones. Prediction is a single scan with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from rackledger.llm import gru
from rackledger.llm.batches import slice_text_batches
from rackledger.llm.expressions import null_to_empty
from rackledger.operators.rows import with_expensive_column
from rackledger.scratch import materialize, scratch_scope

UNDETERMINED = "und"
WINDOW_BYTES = 64

_LETTER_PATTERN = r"\p{L}"
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 128
_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("lang", pa.string())]
)


@dataclass(frozen=True)
class LanguageIdModel:
    languages: tuple[str, ...]
    weights: gru.Weights


def train_language_id_model(
    docs: DataFrame,
    sample_rows: int = 8000,
    hidden_size: int = 12,
    steps: int = 250,
    seed: int = 0,
) -> LanguageIdModel:
    """Train on at most ``sample_rows`` full documents, stratified by ``lang`` with an equal quota per language.

    Training windows are sampled at random offsets within these texts, and every text is sampled equally often
    regardless of its length.

    Only ``text`` and ``lang`` are read. Rows with no language or no letters are dropped, and the rest are deduplicated.
    If no rows remain, the model always predicts ``und``. ``hidden_size`` is the state size per direction. The default
    suits a handful of languages; many or closely related languages need a larger ``hidden_size`` and more ``steps``.
    """
    labelled = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    samples = _sample_windows(
        labelled, sample_rows, 2 * steps * _TRAINING_BATCH_SIZE, seed
    )
    languages = sorted({language for language, _ in samples})
    rng = np.random.default_rng(seed)
    weights = gru.Weights.random(hidden_size, max(len(languages), 1), rng)
    if len(languages) > 1:
        windows, sample_indices = gru.split_into_windows(
            [window for _, window in samples], WINDOW_BYTES
        )
        labels = np.array(
            [languages.index(language) for language, _ in samples], np.int16
        )[sample_indices]
        weights = gru.train(
            weights,
            [_sample_training_batch(windows, labels, rng) for _ in range(steps)],
        )
    return LanguageIdModel(tuple(languages) or (UNDETERMINED,), weights)


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, with_spans: bool = False
) -> DataFrame:
    """Predict the most likely language of each full ``text``, returning ``doc_id``, ``lang_pred`` and ``score``.

    Ties go to the language that sorts first. Text that is null, empty or has no letters gets ``und`` with score 0.
    Each input row produces one output row, including long, duplicate and null-id rows, so empty input returns no rows.
    Extra columns are ignored regardless of name.

    ``with_spans`` adds the run-length encoded per-byte labels as ``spans``. Each span has a ``lang``, a 0-based
    ``start`` and a ``length``, measured in UTF-8 bytes.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(model.languages, object)
        for batch in slice_text_batches(batches):
            texts = batch["text"].to_pylist()
            mean_probs, labels = _read(model, texts, with_spans)
            predicted = np.where(
                mean_probs.any(axis=1),
                languages[mean_probs.argmax(axis=1)],
                UNDETERMINED,
            )
            scores = np.where(predicted == UNDETERMINED, 0, mean_probs.max(axis=1))
            columns = {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(predicted, pa.string()),
                "score": scores,
            }
            if with_spans:
                columns["spans"] = pa.array(
                    [_labels_to_spans(doc_labels, languages) for doc_labels in labels],
                    pa.list_(_SPAN_TYPE),
                )
            yield pa.record_batch(columns)

    text_bytes = null_to_empty(
        when(col("text").rlike(_LETTER_PATTERN), col("text"))
    ).cast("binary")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    schema += (
        ", spans array<struct<start bigint, length bigint, lang string>>" * with_spans
    )
    return docs.select("doc_id", text_bytes.alias("text")).mapInArrow(identify, schema)


@scratch_scope()
def _sample_windows(
    labelled: DataFrame, sample_rows: int, windows: int, seed: int
) -> list[tuple[str, bytes]]:
    """Sample approximately ``windows`` byte windows and return them as (language, window) pairs.

    Each language's distinct texts are downsampled to about twice its quota before ranking, which avoids large window
    partitions.
    """
    hashed = labelled.withColumn("draw", xxhash64(lit(seed), "text"))
    text_keys = materialize(hashed.select("lang", "draw").distinct())
    lang_counts = text_keys.groupBy("lang").count().limit(sample_rows + 1).collect()
    if len(lang_counts) > sample_rows:
        raise ValueError("sample_rows must be at least the number of languages")
    if not lang_counts:
        return []
    quota = sample_rows // len(lang_counts)
    text_count = create_map(*(lit(value) for pair in lang_counts for value in pair))[
        col("lang")
    ]
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_keys = (
        text_keys.filter(pmod("draw", text_count) < 2 * quota)
        .withColumn("rank", rank)
        .filter(col("rank") <= quota)
    )
    sample = hashed.join(broadcast(sampled_keys), ["lang", "draw"], "left_semi")

    def sample_window(window_number: Column) -> Column:
        start = pmod(
            xxhash64("draw", window_number),
            greatest(length("bytes") - WINDOW_BYTES, lit(0)) + 1,
        )
        return col("bytes").substr(start.cast("int") + 1, lit(WINDOW_BYTES))

    windows_per_text = lit(
        ceil(windows / sum(min(count, quota) for _, count in lang_counts))
    )
    with_windows = with_expensive_column(
        sample, "bytes", col("text").cast("binary")
    ).select(
        "lang",
        "draw",
        transform(sequence(lit(1), windows_per_text), sample_window).alias("windows"),
    )
    return sorted(
        (row.lang, bytes(window))
        for row in with_windows.distinct().collect()
        for window in row.windows
    )


def _sample_training_batch(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random windows, splicing about a quarter with a second window so the network learns per-byte labels."""
    first, second = rng.integers(len(labels), size=(2, _TRAINING_BATCH_SIZE))
    is_second = np.arange(WINDOW_BYTES)[:, None] > rng.integers(
        4 * WINDOW_BYTES, size=_TRAINING_BATCH_SIZE
    )
    spliced = np.where(is_second, windows[:, second], windows[:, first])
    return spliced, np.where(is_second, labels[second], labels[first])


def _read(
    model: LanguageIdModel, texts: Sequence[bytes], with_labels: bool
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's mean probabilities (all 0 for empty text) and, if ``with_labels`` is set, its per-byte labels."""
    windows, text_indices = gru.split_into_windows(texts, WINDOW_BYTES)
    totals = np.zeros((len(texts), len(model.languages)))
    labels = np.zeros((len(text_indices) * with_labels, WINDOW_BYTES), np.int16)
    for offset in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _INFERENCE_BATCH_SIZE)
        byte_probs = gru.predict_probabilities(model.weights, windows[:, batch_slice])
        np.add.at(totals, text_indices[batch_slice], byte_probs.sum(axis=0).T)
        if with_labels:
            labels[batch_slice] = byte_probs.argmax(axis=1).T
    starts = WINDOW_BYTES * np.searchsorted(text_indices, range(len(texts)))
    labels_by_text = [
        labels.ravel()[start : start + len(text)] for start, text in zip(starts, texts)
    ]
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5), labels_by_text


def _labels_to_spans(
    labels: np.ndarray, languages: np.ndarray
) -> list[tuple[int, int, str]]:
    starts = np.flatnonzero(np.diff(labels, prepend=-1))
    return list(
        zip(
            starts.tolist(),
            np.diff(starts, append=len(labels)).tolist(),
            languages[labels[starts]],
        )
    )
