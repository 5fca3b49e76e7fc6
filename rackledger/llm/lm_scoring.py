"""Score documents with a word-level probabilistic suffix tree and an add-one smoothed unigram baseline.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text. Counts cover every
token of the training texts: one scan counts the words, and one scan per depth counts the next words of each candidate
context. Words and phrases are compared by 64-bit hashes.

The tree is stored in DataFrames that grow with the corpus. Frequent phrases would be hot keys in any shuffle, so they
are broadcast to the tasks. Rare phrases are joined to their occurrences by hash bucket. Both paths give the same
scores. All per-token data is shuffled as packed arrays.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from rackledger.llm.batches import slice_text_batches
from rackledger.llm.expressions import null_to_empty
from rackledger.llm.packed import PACKED_SCHEMA, pack, unpack
from rackledger.llm.suffix_tree import (
    build_next_level,
    phrase_keys,
    compute_phrase_weights,
    build_root_level,
)
from rackledger.operators.joins import PREFILTER_SLOTS
from rackledger.scratch import materialize, materialize_with, release
from rackledger.session import configured

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""

_WEIGHT_COLUMNS = ("known", "lift", "gain")
_BLOOM_FILTER_SHIFTS = (40, 46, 52)
_BYTES_PER_PHRASE = 32
_BYTES_PER_TOKEN = 8

_LOW_RESOURCE_CONF = {
    # Each step materializes its result, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Packed rows are large, and a batch is copied several times on its way to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Thresholds for adding a context to the tree. None of them depends on the corpus size.

    A context of at most ``max_depth`` words is a candidate if it occurs at least ``min_count`` times. A next word gets
    its own probability if it follows the context at least that often. The context is kept if its count times its log10
    divergence from its suffix is at least ``min_gain``: by default, if it raises the joint likelihood of its next words
    tenfold.

    The other two settings don't affect scores. ``sent_bytes`` caps the size of the frequent phrases broadcast to the
    tasks, and ``bucket_phrases`` is the approximate number of phrases per counting or lookup task.
    """

    max_depth: int = 3
    min_count: int = 3
    min_gain: float = 1.0
    sent_bytes: int = 64 * 1024 * 1024
    bucket_phrases: int = 1_000_000


@dataclass(frozen=True)
class WordModel:
    """A trained suffix tree's phrase ``weights``. Phrases seen at least ``frequent_count`` times count as frequent."""

    levels: tuple[DataFrame, ...]
    depth: int
    weights: DataFrame
    frequent_count: int
    bucket_phrases: int
    train_tokens: int
    distinct_tokens: int


def train_word_model(
    docs: DataFrame,
    config: TreeGrowthConfig = TreeGrowthConfig(),
    keep_levels: bool = False,
) -> WordModel:
    """Train a model on ``text``. Nulls count as empty, duplicate rows count each time, and the input may be empty.

    Scoring needs only the weights. ``keep_levels`` also retains the tree's levels, root first, for inspection.
    """
    texts = docs.select(null_to_empty("text").alias("text"))
    with configured(docs.sparkSession, _LOW_RESOURCE_CONF):
        estimated_tokens = (
            texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // _BYTES_PER_TOKEN
        word_counts = _count_next_words(
            texts,
            0,
            None,
            np.zeros(1, np.int64),
            1,
            _compute_num_buckets(texts, estimated_tokens, config),
        )
        vocabulary, total_tokens, distinct_tokens = materialize_with(
            word_counts.select("word", "count"), zeroifnull(F.sum("count")), count("*")
        )
        # For each phrase length, at most total_tokens / n phrases can occur n or more times.
        frequent_count = ceil(
            total_tokens
            * (config.max_depth + 1)
            * _BYTES_PER_PHRASE
            / config.sent_bytes
        )
        is_hot = col("count") >= max(frequent_count, config.bucket_phrases // 16)

        levels = [build_root_level(vocabulary, total_tokens + distinct_tokens + 1)]
        buckets = _compute_num_buckets(texts, total_tokens, config)
        for depth in range(1, config.max_depth + 1):
            candidates = levels[-1].where(col("count") >= config.min_count)
            if candidates.isEmpty():
                break
            hot_contexts = (
                candidates.where(is_hot).select("phrase").toArrow()[0].to_numpy()
            )
            next_word_counts = _count_next_words(
                texts,
                depth,
                _build_bloom_filter(candidates),
                hot_contexts,
                config.min_count,
                buckets,
            )
            levels.append(
                build_next_level(next_word_counts, candidates, config.min_gain)
            )
        weights = materialize(compute_phrase_weights(levels))
    if not keep_levels:
        release(vocabulary, *levels)
    retained_levels = tuple(levels) if keep_levels else ()
    return WordModel(
        retained_levels,
        len(levels) - 1,
        weights,
        frequent_count,
        config.bucket_phrases,
        total_tokens,
        distinct_tokens,
    )


def score_documents(docs: DataFrame, model: WordModel) -> DataFrame:
    """Compute the log-likelihood of each document's full ``text``.

    Returns ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in training), ``train_tokens``,
    and two log10 probabilities: ``base_score`` from the add-one unigram model and ``score`` from the tree. Both map all
    unseen words to a single unknown token. A model trained on no texts has only that token and scores everything 0.

    A null or empty text consists of just the end token. Each input row produces one output row, including long texts,
    duplicates and null ids, so empty input gives empty output. Other columns are ignored regardless of their names.
    """
    is_frequent = col("count") >= model.frequent_count
    frequent, rare = (
        model.weights.where(condition).drop("count")
        for condition in (is_frequent, ~is_frequent)
    )
    buckets = _compute_num_buckets(docs, rare.count(), model)
    score_schema = f"row_id bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint"
    score_schema += ", known double, lift double, gain double"

    # Sort so that row ids are deterministic across task retries.
    texts = docs.select(
        "doc_id", null_to_empty("text").alias("text")
    ).sortWithinPartitions(xxhash64("doc_id", "text"))
    score_frequent = partial(
        _score_frequent_phrases,
        frequent.toArrow(),
        _build_bloom_filter(rare),
        model.depth,
        buckets,
    )
    scores_and_lookups = texts.withColumn(
        "row_id", monotonically_increasing_id()
    ).mapInArrow(score_frequent, f"{PACKED_SCHEMA}, {score_schema}")
    rare_weights = rare.mapInArrow(
        partial(_pack_weights, buckets), PACKED_SCHEMA
    ).withColumnRenamed("content", "weights")
    bucketed = scores_and_lookups.unionByName(
        rare_weights, allowMissingColumns=True
    ).repartitionById(buckets, "bucket")
    partial_scores = (
        bucketed.sortWithinPartitions(isnull("weights"))
        .drop("bucket")
        .mapInArrow(_score_rare_phrases, score_schema)
    )

    sums = (F.sum(name).alias(name) for name in ("n_tokens", *_WEIGHT_COLUMNS))
    with configured(docs.sparkSession, _LOW_RESOURCE_CONF):
        scored = materialize(
            partial_scores.groupBy("row_id").agg(F.max("doc_id").alias("doc_id"), *sums)
        )
    base_score = (
        f"lift - n_tokens * {log10(model.train_tokens + model.distinct_tokens + 1)!r}D"
    )
    return scored.selectExpr(
        "doc_id",
        "n_tokens",
        "bigint(known) AS n_known",
        f"{model.train_tokens}L AS train_tokens",
        f"{base_score} AS base_score",
        f"{base_score} + gain AS score",
    )


def _score_frequent_phrases(
    frequent: pa.Table,
    rare_filter: np.ndarray,
    depth: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial scores from frequent phrases, and its candidate rare phrases packed with its row id."""
    index = pd.Index(frequent["phrase"].to_numpy())
    # get_indexer returns -1 for a missing phrase, which selects the appended 0.
    weights = {
        name: np.append(frequent[name].to_numpy(), 0.0) for name in _WEIGHT_COLUMNS
    }
    for batch in slice_text_batches(batches):
        (words, offsets), row_ids = (
            _word_keys(batch["text"]),
            batch["row_id"].to_numpy(),
        )
        phrase_row_ids = np.repeat(row_ids, np.diff(offsets))
        scores = dict.fromkeys(_WEIGHT_COLUMNS, 0)
        lookups = []
        for contexts, within_text in _iter_context_keys(words, offsets, depth):
            keys = phrase_keys(contexts, words)
            positions = np.where(within_text, index.get_indexer(keys), -1)
            for name, values in weights.items():
                scores[name] += np.add.reduceat(values[positions], offsets[:-1])
            rare_indices = np.flatnonzero(within_text & (positions < 0))
            rare_indices = rare_indices[_might_contain(rare_filter, keys[rare_indices])]
            lookups.append((keys[rare_indices], phrase_row_ids[rare_indices]))
        phrases, phrase_row_ids = np.concatenate(lookups, axis=1)
        score_columns = {
            "row_id": row_ids,
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets).astype(np.int64),
            **scores,
        }
        partial_scores = pa.table(
            {"bucket": (row_ids % buckets).astype(np.int32), **score_columns}
        )
        tables = [
            pa.table(pack(phrases, buckets, phrases, phrase_row_ids)),
            partial_scores,
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _pack_weights(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        phrases = batch["phrase"].to_numpy()
        yield pack(
            phrases,
            buckets,
            phrases,
            *(batch[name].to_numpy().astype(float) for name in _WEIGHT_COLUMNS),
        )


def _score_rare_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash join a bucket's packed phrases to its ``weights``, which must come first, and yield partial text scores."""
    weight_chunks, index = [], None
    for batch in batches:
        weight_chunks.append(
            unpack(batch["weights"].drop_null(), 1 + len(_WEIGHT_COLUMNS))
        )
        frequent_scores = batch.filter(batch["row_id"].is_valid()).drop_columns(
            ["content", "weights"]
        )
        yield frequent_scores
        for content in filter(lambda value: value.is_valid, batch["content"]):
            if index is None:
                keys, *weights = np.concatenate(weight_chunks, axis=1)
                index, weight_chunks = pd.Index(keys), []
            phrases, phrase_row_ids = unpack([content], 2)
            positions = index.get_indexer(phrases)
            (codes, row_ids), positions = (
                pd.factorize(phrase_row_ids[positions >= 0]),
                positions[positions >= 0],
            )
            sums = (
                np.bincount(codes, values[positions].view(float)) for values in weights
            )
            null_columns = (
                pa.nulls(len(row_ids), frequent_scores[name].type)
                for name in ("doc_id", "n_tokens")
            )
            yield pa.record_batch(
                [row_ids, *null_columns, *sums], schema=frequent_scores.schema
            )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words. Appending a space and left-trimming yields exactly one empty end token."""
    terminated = pc.binary_join_element_wise(
        texts, pa.scalar(END_TOKEN, texts.type), pa.scalar(" ", texts.type)
    )
    return pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(terminated))
    )


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets that delimit each text in it."""
    tokens = _tokenize(texts)
    encoded = pc.dictionary_encode(tokens.values)
    unique_tokens = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    keys = np.fromiter(
        map(xxh64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    ).view(np.int64)
    return keys[encoded.indices.to_numpy()], tokens.offsets.to_numpy()


def _iter_context_keys(
    words: np.ndarray, offsets: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 0 to ``depth``, yield every token's context key and a mask of contexts that fit their text.

    The context of a text's first token is an end token, and no context extends further back.
    """
    positions = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    contexts = np.zeros_like(words)
    for length in range(depth + 1):
        yield contexts, positions >= length - 1
        # The first position wraps around to the last token, which is always an end token.
        contexts = np.roll(phrase_keys(contexts, words), 1)


def _count_next_words(
    texts: DataFrame,
    depth: int,
    candidate_filter: np.ndarray | None,
    hot_contexts: np.ndarray,
    min_count: int,
    buckets: int,
) -> DataFrame:
    """Count each next ``word`` for every ``context`` that passes ``candidate_filter``.

    Words below ``min_count`` are pooled into rows with a null word, where ``followers`` is their distinct count. Each
    context is shuffled to a single bucket and dropped if no word reaches the threshold. The exception is
    ``hot_contexts``, which are salted by word across all buckets to avoid skew.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, offsets = _word_keys(batch["text"])
            *_, (contexts, mask) = _iter_context_keys(words, offsets, depth)
            if candidate_filter is not None:
                mask &= _might_contain(candidate_filter, contexts)
            contexts, words, counts = _aggregate_pair_counts(
                contexts[mask], words[mask]
            )
            keys = np.where(
                pd.Index(contexts).isin(hot_contexts), contexts ^ words, contexts
            )
            yield pack(keys, buckets, contexts, words, counts)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        contexts, words, counts = _aggregate_pair_counts(*unpack(bucket["content"], 3))
        meets_min_count = counts >= min_count
        is_pooled = ~meets_min_count & pd.Index(contexts).isin(
            np.concatenate([contexts[meets_min_count], hot_contexts])
        )
        codes, pooled_contexts = pd.factorize(contexts[is_pooled])
        per_word = {
            "context": contexts[meets_min_count],
            "word": words[meets_min_count],
            "count": counts[meets_min_count],
        }
        pooled = {
            "context": pooled_contexts,
            "count": np.bincount(codes, counts[is_pooled]).astype(np.int64),
        }
        parts = [
            per_word | {"followers": np.ones_like(per_word["count"])},
            pooled | {"followers": np.bincount(codes)},
        ]
        return pa.concat_tables(map(pa.table, parts), promote_options="default")

    by_bucket = (
        texts.mapInArrow(compute_partial_counts, PACKED_SCHEMA)
        .repartitionById(buckets, "bucket")
        .groupBy("bucket")
    )
    return by_bucket.applyInArrow(
        merge_counts, "context bigint, word bigint, count bigint, followers bigint"
    )


def _aggregate_pair_counts(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Group by (context, word) and sum ``counts``, which default to 1 per entry."""
    codes, unique_keys = pd.factorize(phrase_keys(contexts, words))
    pair_indices = np.empty(len(unique_keys), np.int64)
    pair_indices[codes] = np.arange(len(codes))
    return (
        contexts[pair_indices],
        words[pair_indices],
        np.bincount(codes, counts).astype(np.int64),
    )


def _compute_num_buckets(
    df: DataFrame, num_phrases: int, config: TreeGrowthConfig | WordModel
) -> int:
    return max(
        ceil(num_phrases / config.bucket_phrases),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _build_bloom_filter(phrases: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter over ``phrase``. The false positive rate rises as the filter fills up."""
    slots = np.zeros(min(phrases.count() + 1, PREFILTER_SLOTS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(phrase, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    slot_masks = (
        phrases.groupBy(pmod("phrase", lit(len(slots))))
        .agg(bit_or(expr(bits)))
        .toArrow()
    )
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return slots


def _might_contain(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    first, second, third = (1 << (keys >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS)
    bits = first | second | third
    return slots[keys % len(slots)] & bits == bits
