"""A probabilistic suffix tree over words, stored as one DataFrame per depth.

Each node is a context, and its children extend it by one preceding word (Ron, Singer and Tishby, "The power of
amnesia", 1996). A node stores smoothed probabilities for the words that follow it more than once. The remaining
probability mass is distributed over the other words in proportion to their probabilities at the parent.

A level has one row per ``phrase`` (a ``context`` plus the next ``word``), with its ``count``, its ``suffix`` (the
phrase without its first word) and the word's conditional ``probability``. Non-root levels also have the probability
``inherited`` from the suffix, and the context's ``total`` and ``log_backoff``. ``log_backoff`` is null if the context
uses its parent's distribution.

Words and phrases are identified by 64-bit keys. A phrase key is the context key rotated left by one bit, XORed with
the word key.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rackledger.operators.joins import join_summary
from rackledger.scratch import materialize, release

_DISCOUNT = 0.75


def phrase_keys(context_keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    return (context_keys << 1 | context_keys >> 63 & 1) ^ word_keys


def build_root_level(vocabulary: DataFrame, denominator: int) -> DataFrame:
    """Build the root level with add-one smoothing, ``(count + 1) / denominator``. The empty context has key 0."""
    return vocabulary.selectExpr(
        "word AS phrase",
        "0L AS context",
        "word",
        "count",
        "0L AS suffix",
        f"(count + 1) / {denominator}L AS probability",
    )


def build_next_level(
    next_word_counts: DataFrame, parent_level: DataFrame, min_gain: float
) -> DataFrame:
    """Build the level below ``parent_level`` from the ``count`` of each repeated ``word`` after each ``context``.

    Rows with a null word aggregate the remaining next words, and ``followers`` gives how many they represent.

    Counts are discounted and smoothed toward the parent, weighted by the node's number of distinct next words. A node
    keeps its own distribution if its count times its Kullback-Leibler divergence from the parent, in log10, is at
    least ``min_gain``.
    """
    counts = materialize(next_word_counts)
    nodes = counts.groupBy("context").agg(
        expr("sum(count) AS total"),
        expr("sum(followers) AS prior"),
        expr("count(word) AS repeated"),
    )
    parents = parent_level.selectExpr("phrase AS context", "suffix AS parent")
    nodes = nodes.filter("repeated > 0").join(parents, "context")

    # A phrase's context and suffix are at least as frequent as the phrase, so the parent level contains both.
    phrases = join_summary(counts.filter("word IS NOT NULL"), nodes, "context", "inner")
    phrases = phrases.withColumn("suffix", _phrase_key("parent"))
    phrases = join_summary(
        phrases,
        parent_level.selectExpr("phrase AS suffix", "probability AS inherited"),
        "suffix",
        "inner",
    )
    smoothed_expr = f"(count - {_DISCOUNT}D + {1 + _DISCOUNT}D * prior * inherited) / (total + prior) AS own"
    phrases = materialize(
        phrases.selectExpr(
            "context", "word", "count", "suffix", "total", "inherited", smoothed_expr
        )
    )

    node_stats = phrases.groupBy("context").agg(
        expr("max(total) AS total"),
        expr("greatest(1 - sum(own), 1e-15) AS own_rest"),
        expr("greatest(1 - sum(inherited), 1e-15) AS inherited_rest"),
        expr("sum(own * log10(own / inherited)) AS own_divergence"),
    )
    node_stats = node_stats.withColumn(
        "log_backoff", expr("log10(own_rest / inherited_rest)")
    )
    significant_nodes = node_stats.filter(
        expr("total * (own_divergence + own_rest * log_backoff)") >= min_gain
    )
    level = join_summary(
        phrases, significant_nodes.select("context", "log_backoff"), "context"
    ).withColumns(
        {
            "phrase": _phrase_key("context"),
            "probability": expr("if(log_backoff IS NULL, inherited, own)"),
        }
    )
    level = materialize(level.drop("own"))
    release(counts, phrases)
    return level


def compute_phrase_weights(levels: Sequence[DataFrame]) -> DataFrame:
    """Compute what each occurrence of a ``phrase`` contributes to a text's scores, along with its training ``count``.

    A unigram counts as ``known`` and has a log10 ``lift`` over an unseen word. A word's log10 probability at a node is
    its log10 probability at the parent, plus the node's backoff weight, plus a correction if the node has an explicit
    probability for the word. Summing ``gain`` over a text's phrases therefore gives the improvement over the root from
    predicting each word with its longest matching context.
    """
    root, *deeper_levels = levels
    weight_dfs = [
        root.selectExpr(
            "phrase", "count", "1L AS known", "log10(count + 1) AS lift", "0D AS gain"
        )
    ]
    for level in deeper_levels:
        significant = level.filter("log_backoff IS NOT NULL")
        weight_dfs.append(
            significant.selectExpr(
                "phrase",
                "count",
                "0L",
                "0D",
                "log10(probability / inherited) - log_backoff",
            )
        )
        weight_dfs.append(
            significant.selectExpr(
                "context", "total", "0L", "0D", "log_backoff"
            ).distinct()
        )
    weights = reduce(lambda acc, df: acc.union(df), weight_dfs)
    sums = (F.sum(name).alias(name) for name in ("known", "lift", "gain"))
    return weights.groupBy("phrase").agg(F.max("count").alias("count"), *sums)


def _phrase_key(context_col: str) -> Column:
    return expr(
        f"(shiftleft({context_col}, 1) | shiftrightunsigned({context_col}, 63)) ^ word"
    )
