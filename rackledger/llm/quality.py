"""Filter documents by quality using two fixed rules and a decision list learned from labelled documents.

All metrics and rules are row-level column expressions, so evaluating a corpus takes a single scan and no shuffle.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    expr,
    flatten,
    get,
    isnull,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rackledger.functions.arrays import let
from rackledger.llm.corpus import bounded_sample
from rackledger.llm.decision_list import Rule, first_matching_rule, learn_rules
from rackledger.llm.expressions import (
    NON_SPACE,
    count_matched_chars,
    null_to_empty,
    safe_ratio,
    words,
)
from rackledger.operators.rows import with_expensive_column

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_WINDOW_WORDS = 3


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, seed: int = 0
) -> list[Rule]:
    """Learn rejection rules from at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, which is 0 for a bad document. Null labels and labels with no matching
    document are ignored, and conflicting labels resolve to the lowest. Documents that fail the fixed rules are excluded
    because the decision list never applies to them. Returns no rules unless there are both good and bad examples.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
    )
    sampled_labels = bounded_sample(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), sample_rows, seed
    )
    metrics = _with_quality_metrics(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    feature_names = list(_build_features())
    training_df = (
        metrics.filter("NOT base_failed")
        .select("doc_id", "is_bad", *feature_names)
        .distinct()
    )
    examples = training_df.orderBy(*training_df.columns).limit(sample_rows).collect()
    features = {
        name: np.array([example[name] for example in examples], float)
        for name in feature_names
    }
    return learn_rules(
        features, np.array([example.is_bad for example in examples], bool), seed=seed
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute quality metrics over each document's full ``text`` and apply the rules.

    Returns ``doc_id`` and:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once;
    - ``base_failed``: the text has fewer than 50 words (including null or empty text), or over half are repeats;
    - ``kept``: the text passes the fixed rules and matches none of ``rules``;
    - ``rejected_by``: ``base``, the first matching rule, or null.

    Each input row produces one output row, including long texts, duplicates and null ids, so empty input gives empty
    output. Other columns are ignored regardless of their names.
    """
    return _apply_quality_rules(docs.select("doc_id", "text"), rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving duplicates and all columns regardless of name."""
    return (
        _apply_quality_rules(docs.select("text", struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    reason = when(col("base_failed"), "base").otherwise(first_matching_rule(rules))
    return (
        _with_quality_metrics(docs)
        .withColumn("rejected_by", reason)
        .withColumn("kept", isnull("rejected_by"))
    )


def _with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts, ``base_failed`` and the features. The optimizer prunes the features that no rule reads."""
    docs_with_counts = with_expensive_column(
        docs, "counts", _compute_text_counts(null_to_empty("text"))
    ).select(*docs.columns, "counts.*")
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return docs_with_counts.withColumns(
        {"base_failed": base_failed, **_build_features()}
    )


def _build_features() -> dict[str, Column]:
    """Build the feature columns available to rules. All are ratios, so rules are independent of text length."""
    text = null_to_empty("text")
    n_words = col("n_words")
    word_chars = col("word_chars")
    return {
        "mean_word_length": safe_ratio(word_chars, n_words),
        "symbols_per_word": safe_ratio(col("n_symbols"), n_words),
        "repeat_share": safe_ratio(col("n_repeat_words"), n_words),
        "dup_line_share": safe_ratio(col("n_dup_lines"), col("n_lines")),
        "words_per_line": safe_ratio(n_words, col("n_lines")),
        "capital_share": safe_ratio(count_matched_chars(text, r"\p{Lu}+"), word_chars),
        "digit_share": safe_ratio(count_matched_chars(text, r"\p{N}+"), word_chars),
        "punctuation_share": safe_ratio(
            count_matched_chars(text, r"\p{P}+"), word_chars
        ),
    }


def _compute_text_counts(text: Column) -> Column:
    def build_counts(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": count_matched_chars(text, _SYMBOL_PATTERN),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(all_words) > _WINDOW_WORDS, _count_repeated_words(all_words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return let(
        words(text),
        lambda all_words: let(
            nonblank_lines, lambda lines: build_counts(all_words, lines)
        ),
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by a hash packed with their start index. Only the few that share a hash are compared as text.
    """

    def hash_ngram(start: Column) -> Column:
        ngram = (all_words[start + offset] for offset in range(_WINDOW_WORDS))
        return shiftleft(F.hash(*ngram).cast("bigint"), 32) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = array_join(
            array(*(all_words[start + offset] for offset in range(_WINDOW_WORDS))), " "
        )
        return struct(ngram.alias("window"), start.alias("start"))

    starts = sequence(lit(0), size(all_words) - _WINDOW_WORDS)
    candidates = _values_with_duplicate_keys(
        transform(starts, hash_ngram), lambda packed: shiftright(packed, 32)
    )
    repeated = _values_with_duplicate_keys(
        transform(candidates, resolve_ngram), lambda candidate: candidate["window"]
    )
    positions = transform(
        repeated["start"],
        lambda start: array(*(start + offset for offset in range(_WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(positions)))


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, index - 1)), key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    return let(sort_array(values), keep_duplicates)
