import random
from collections import Counter

import numpy as np
import pytest

from rackledger.llm.corpus import bounded_sample, read_table
from rackledger.llm.decision_list import Condition, Rule, learn_rules
from rackledger.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from rackledger.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows, get_executed_plan, to_sorted_tuples
from tests.llm.corpus_builder import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
SYMBOL_RULE = Rule((Condition("symbols_per_word", True, 0.2),))
CAPITAL_RULE = Rule(
    (Condition("capital_share", True, 0.5), Condition("mean_word_length", False, 9.0))
)


def expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "🙂#", "\n", " \n", "\r\n", "<|>", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(500)]
    # The last text has enough distinct trigrams to cause 32-bit hash collisions.
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "x " * 30_000, " ".join(map(str, range(300_000)))]),
    ]
    quality_df = evaluate_quality(documents(spark, rows), [])
    assert_same_rows(
        quality_df.drop("kept", "rejected_by"), [expected_counts(*row) for row in rows]
    )
    assert "Exchange" not in get_executed_plan(quality_df)


def test_first_matching_rule_is_the_rejection_reason(spark):
    clean_text = generate_text(80, 1)
    symbol_text = clean_text.replace(" ", "# ")
    docs_df = documents(
        spark,
        [
            (1, clean_text),
            (1, clean_text),
            (2, symbol_text),
            (3, clean_text.upper()),
            (4, symbol_text.upper()),
            (5, None),
        ],
    )
    rules = [CAPITAL_RULE, SYMBOL_RULE]
    reasons = [
        reason
        for _, reason in to_sorted_tuples(
            evaluate_quality(docs_df, rules).select("doc_id", "rejected_by")
        )
    ]
    assert reasons == [
        None,
        None,
        "symbols_per_word > 0.2",
        str(CAPITAL_RULE),
        str(CAPITAL_RULE),
        "base",
    ]
    assert_same_rows(drop_low_quality(docs_df, rules), docs_df.filter("doc_id = 1"))


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    predicted = np.logical_or.reduce([rule.covers(features) for rule in rules])
    assert (predicted == true_labels).mean() > 0.99 and sum(
        len(rule.conditions) for rule in rules
    ) <= 8


@pytest.mark.parametrize("share", [0, 0.1, 1])
def test_uninformative_features_produce_no_rules(share):
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            {"a": rng.random(3000), "tied": np.ones(3000)}, rng.random(3000) < share
        )
        == []
    )


def test_ignores_invalid_labels_and_uses_lowest_label_per_document(spark):
    rows = [
        (
            doc_id,
            generate_text(90, doc_id).replace(" ", "* " if doc_id % 3 == 0 else " "),
        )
        for doc_id in range(10, 40)
    ]
    labels = [(doc_id, 1) for doc_id in range(10, 40)] + [
        (doc_id, 0) for doc_id in range(12, 40, 3)
    ]
    labels += [(None, 0), (11, None), (999, 0), (1, 0), (7, 1), (7, 1)]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    (rule,) = learn_quality_rules(docs_df, documents(spark, labels, LABELS_SCHEMA))
    rejected_df = (
        evaluate_quality(docs_df, [rule])
        .filter("NOT kept AND NOT base_failed")
        .select("doc_id")
    )
    assert to_sorted_tuples(rejected_df) == list(zip(range(12, 40, 3)))


def test_empty_input_returns_no_rules_and_no_rows(spark):
    assert (
        learn_quality_rules(documents(spark, []), documents(spark, [], LABELS_SCHEMA))
        == []
    )
    assert (
        evaluate_quality(documents(spark, []), []).isEmpty()
        and drop_low_quality(documents(spark, []), []).isEmpty()
    )


def test_bounded_sample_limits_rows_and_ignores_partitioning(spark):
    sample = to_sorted_tuples(bounded_sample(spark.range(5000), 100, seed=0))
    assert len(sample) == 100 and sample == to_sorted_tuples(
        bounded_sample(spark.range(5000).repartition(3), 100, seed=0)
    )


def test_rules_are_accurate_on_held_out_labels(spark, sample):
    docs_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(
        docs_df, learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = quality_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.99


def test_counts_match_reference_on_sample_data(spark, small_sample):
    rows = to_sorted_tuples(
        read_table(spark, small_sample, "documents").select("doc_id", "text")
    )
    quality_df = quality_verdicts(spark, small_sample)
    assert_same_rows(
        quality_df.drop("kept", "rejected_by"), [expected_counts(*row) for row in rows]
    )
