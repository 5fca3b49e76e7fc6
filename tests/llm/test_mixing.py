import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from rackledger.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    compute_shard_quotas,
    compute_source_targets,
)
from rackledger.llm.queries import source_mix
from rackledger.session import create_small_dataframe
from tests.brute_force import group_by
from tests.comparing import assert_same_rows, records, to_sorted_tuples
from tests.llm.corpus_builder import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig(
    (5, 2, 1), budget=1.5, max_repeats=2, block_tokens=16, shard_blocks=50
)


def expected_targets(sizes: dict, config: MixConfig) -> dict:
    """Compute per-source token targets, redistributing the excess until none exceeds its repeat limit."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    cycle_weights = not isinstance(config.weights, dict)
    weights = Counter(
        dict(zip(sorted_sources, itertools.cycle(config.weights)))
        if cycle_weights
        else config.weights
    )
    fixed_targets = {name: 0 for name in sizes if not weights[name]}
    while True:
        remaining_budget = config.budget * sum(sizes.values()) - sum(
            fixed_targets.values()
        )
        shares = {name: weights[name] for name in sizes if name not in fixed_targets}
        targets = {
            name: remaining_budget * weight / sum(shares.values())
            for name, weight in shares.items()
        }
        limits = {name: config.max_repeats * sizes[name] for name in targets}
        if not (
            capped := {
                name: limit for name, limit in limits.items() if targets[name] > limit
            }
        ):
            return fixed_targets | targets
        fixed_targets |= capped


def assert_valid_mix(mix: list[dict], config: MixConfig) -> None:
    by_source = group_by(mix, lambda row: row["source"])
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in expected_targets(sizes, config).items():
        rows = by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert abs(sum(row["taken"] for row in rows) - target) < 1
    for row in mix:
        counts = Counter(
            span["first_token"] + offset
            for span in row["spans"]
            for offset in range(span["n_tokens"])
        )
        assert counts.total() == row["taken"]
        assert all(
            0 <= token < row["size"] and count <= config.max_repeats
            for token, count in counts.items()
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot", "hot", "hot", "Zed", "é", "￿", "🙂", "", None]
    random_rows = [
        (doc_id, generate_text(rng.randrange(300), doc_id), rng.choice(sources))
        for doc_id in range(100, 400)
    ]
    return [
        *random_rows,
        *((*row, "hot") for row in EDGE_CASE_ROWS),
        (8, None, "wordless"),
        (9, "few  words\there", "tiny"),
    ]


@pytest.mark.parametrize(
    "recipe",
    [
        RECIPE,
        MixConfig((5, 2, 1), budget=3, max_repeats=2),
        MixConfig({"a": 0.1, "c": 3, None: 1, "absent": 9}, 0.4),
    ],
)
def test_targets_match_iterative_redistribution(spark, recipe):
    sizes = {
        "a": 1000,
        "b": 10,
        "c": 300,
        "d": 0,
        "e": 50,
        "f": 5000,
        "B": 300,
        None: 700,
    }
    targets_df = compute_source_targets(
        create_small_dataframe(spark, sizes.items(), "source string, size bigint"),
        recipe,
    )
    assert_same_rows(
        targets_df,
        [
            (name, sizes[name], target)
            for name, target in expected_targets(sizes, recipe).items()
        ],
    )


@pytest.mark.parametrize("shard_blocks", [1, 7, 10_000])
def test_quotas_match_sequential_sainte_lague_allocation(spark, shard_blocks):
    targets = {
        "a": 9000.0,
        "b": 3000.0,
        "c": 3000.0,
        "d": 1000.0,
        "e": 3.0,
        "f": 0.0,
        None: 497.0,
    }
    allocated, quotas = Counter(), {}
    for block_index in range(1651):
        below_target = (
            source for source in targets if 10 * allocated[source] < targets[source]
        )
        selected = max(
            below_target,
            key=lambda source: Fraction(targets[source]) / (2 * allocated[source] + 1),
        )
        quotas.setdefault(
            (block_index // shard_blocks, selected), [0, allocated[selected]]
        )[0] += 1
        allocated[selected] += 1
    sources_df = create_small_dataframe(
        spark, targets.items(), "source string, target double"
    )
    actual_df = compute_shard_quotas(
        sources_df, MixConfig((1,), block_tokens=10, shard_blocks=shard_blocks)
    )
    assert_same_rows(actual_df, [(*key, *value) for key, value in quotas.items()])


def test_mix_meets_targets_preserves_text_and_ignores_input_order(spark, rows):
    mix = records(mix_sources(documents(spark, rows, DOCUMENTS_SCHEMA), RECIPE))
    assert Counter((row["doc_id"], row["size"]) for row in mix) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    assert_valid_mix(mix, RECIPE)
    words = {
        (doc_id, len(split_words(text))): split_words(text) for doc_id, text, _ in rows
    }
    tokens_per_shard = Counter()
    for row in mix:
        for span in row["spans"]:
            expected = words[row["doc_id"], row["size"]][span["first_token"] :][
                : span["n_tokens"]
            ]
            assert split_words(span.pop("text")) == expected
            tokens_per_shard[span["shard"]] += span["n_tokens"]
    assert (
        max(tokens_per_shard.values())
        == tokens_per_shard[0]
        == RECIPE.block_tokens * RECIPE.shard_blocks
    )
    reordered_df = documents(spark, rows[::-1], DOCUMENTS_SCHEMA).repartition(5)
    assert to_sorted_tuples(
        plan_mix(reordered_df, RECIPE).drop("document")
    ) == to_sorted_tuples(mix)


def test_small_budget_returns_all_rows_and_sampled_span_text(spark, rows):
    mix = records(
        mix_sources(
            documents(spark, rows, DOCUMENTS_SCHEMA), MixConfig((1,), budget=0.02)
        )
    )
    spans = [span for row in mix for span in row["spans"]]
    assert len(mix) == len(rows) and 0 < len(spans) < len(rows) / 2
    assert all(len(split_words(span["text"])) == span["n_tokens"] for span in spans)


def test_tiny_source_meets_target_with_at_most_one_partial_block_per_source(
    spark, rows
):
    config = MixConfig((5, 2, 1), budget=1.5, max_repeats=2, shard_blocks=1)
    mix = records(plan_mix(documents(spark, rows, DOCUMENTS_SCHEMA), config))
    block_sizes = Counter()
    assert_valid_mix(mix, config)
    for row in mix:
        for span in row["spans"]:
            block_sizes[row["source"], span["shard"]] += span["n_tokens"]
    partial_blocks = Counter(
        source
        for (source, _), tokens in block_sizes.items()
        if tokens != config.block_tokens
    )
    assert partial_blocks["tiny"] == max(partial_blocks.values()) == 1


def test_quotas_scale_with_block_count_for_many_sources_and_shards(spark):
    sources_df = spark.range(20_000).selectExpr("string(id) AS source", "20D AS target")
    quotas_df = compute_shard_quotas(
        sources_df, MixConfig((1,), block_tokens=10, shard_blocks=2)
    )
    assert quotas_df.selectExpr(
        "count(*)", "count(DISTINCT shard)", "max(quota)"
    ).first() == (40_000, 20_000, 1)


def test_empty_input_returns_empty_mix_and_negative_weight_raises(spark):
    assert mix_sources(documents(spark, [], DOCUMENTS_SCHEMA), RECIPE).isEmpty()
    with pytest.raises(ValueError, match="out of range"):
        MixConfig((1, -1))


def test_mix_meets_targets_on_sample_data(spark, small_sample):
    assert_valid_mix(
        records(source_mix(spark, small_sample)),
        MixConfig((5, 2, 1), budget=1.5, max_repeats=2),
    )
