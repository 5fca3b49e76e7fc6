import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from rackledger.llm.four_russians import bit_planes, inner_products
from rackledger.llm.hard_negatives import MiningConfig, mine_hard_negatives
from rackledger.llm.queries import hard_negatives
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.corpus_builder import documents

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected_triplets(rows, anchor_step, config=MiningConfig()):
    quantized = {
        key: (label, [math.floor(config.scale * value) for value in vector])
        for key, vector, label in rows
        if None not in (key, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    for anchor, (label, vector) in quantized.items():
        if anchor % anchor_step:
            continue
        scores = {
            key: sum(a * b for a, b in zip(vector, other))
            for key, (_, other) in quantized.items()
            if key != anchor
        }
        ranked = sorted(
            (key for key in scores if abs(scores[key]) < 2**63),
            key=lambda key: (-scores[key], key),
        )
        for positive in [key for key in ranked if quantized[key][0] == label][
            : config.positives
        ]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negatives = [
                key
                for key in ranked
                if quantized[key][0] != label and low <= 100 * scores[key] <= high
            ]
            for rank, negative in enumerate(negatives[: config.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def random_rows(count, dimensions, labels, values):
    rng = random.Random(count)
    return [
        (key - 20, rng.choices(values, k=dimensions), rng.choice(labels))
        for key in range(count)
    ]


@pytest.mark.parametrize("bits", [0, 1, 3, 7, 8, 15, 16, 29, 31, 52, 63, 120])
def test_inner_products_are_exact_at_any_magnitude(bits):
    rng = np.random.default_rng(bits)
    anchors, candidates = (
        np.floor(rng.uniform(-1, 1, (count, 24)) * 2.0**bits) for count in (5, 1100)
    )
    anchors[0], candidates[0], candidates[1], candidates[2] = (
        -(2.0**bits),
        -(2.0**bits),
        2.0**bits,
        0,
    )
    to_int = np.frompyfunc(int, 1, 1)
    assert (
        inner_products(anchors, bit_planes(candidates)).tolist()
        == (to_int(anchors) @ to_int(candidates).T).tolist()
    )


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 4, 0, 100, scale=4, block_values=9000)]
)
def test_handles_ties_and_skewed_labels_and_vectors_across_block_sizes(spark, mining):
    rows = random_rows(600, 11, [0, 0, 0, 1, 2], [-0.5, -0.25, 0.0, 0.25, 1.0])
    rows += [(key, rows[0][1], key % 3) for key in range(1000, 1300)]
    expected = list(expected_triplets(rows, 3, mining))
    assert len(expected) > 2000
    assert_same_rows(
        mine_hard_negatives(
            documents(spark, rows, SCHEMA), col("vec_id") % 3 == 0, mining
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    rows = random_rows(60, 5, ["cat", "dog", ""], [-1.0, -0.001953125, 0.0, 0.5, 0.75])
    vectors = [
        None,
        [],
        [0.0],
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf],
        [2.0**30],
        [2.0**100],
        [0.5] * 20,
    ]
    rows += [(100 + 2 * i, vector, "cat") for i, vector in enumerate(vectors)]
    rows += [
        (None, [1.0], "cat"),
        (200, [1.0], None),
        (202, [1.0], "alone"),
        *rows[:30],
    ]
    df = documents(
        spark, rows, "vec_id bigint, embedding array<float>, label string"
    ).withColumn("id", lit(1))
    assert_same_rows(
        mine_hard_negatives(df, col("vec_id") % 2 == 0), expected_triplets(rows, 2)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [1.0], 1)],
        [(0, [1.0], 1)],
        [(0, [1.0], 1), (1, [-1.0], 1), (3, [-0.6], 2)],
    ],
)
def test_no_triplets_without_anchor_or_positive_scoring_above_zero(spark, rows):
    assert (
        mine_hard_negatives(documents(spark, rows, SCHEMA), col("vec_id") == 0).count()
        == 0
    )


def test_sample_matches_brute_force_without_cross_join(spark, sample):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/embeddings.parquet").to_pylist()
    ]
    triplets_df = hard_negatives(spark, sample)
    assert_same_rows(triplets_df, expected_triplets(rows, 50))
    assert "CartesianProduct" not in get_executed_plan(
        triplets_df
    ) and "NestedLoop" not in get_executed_plan(triplets_df)
