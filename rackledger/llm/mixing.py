"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

1. Each source gets a token target: its weighted share of the budget, capped at a multiple of its size.
2. The mix is a sequence of block-sized slots, split into shards. Each slot goes to the source with the highest quotient
   target / (2 * slots so far + 1). This gives integer quotas per shard, and every shard is itself a proportional mix.
   A source gets no more slots once it reaches its target, so its last block may be partial.
3. A source's documents are concatenated in a seeded order into a circular sequence, which is split into blocks. The
   seed selects the block for its first slot, and later slots take the following blocks. No token is therefore repeated
   until all have been sampled once, and a document is split only at a quota boundary.

Planning shuffles only document sizes. Nothing is collected to the driver, and no task gathers all documents of a
source. Only the table with one row per source is sorted in a single task. Tokens are delimited by ASCII whitespace.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rackledger.llm.expressions import NON_SPACE, SPACE, document_key, words
from rackledger.operators.joins import join_summary, bloom_prefilter
from rackledger.operators.ordered import with_row_number
from rackledger.operators.rows import split_into_batches
from rackledger.scratch import materialize, materialize_with

_TOKENS_PER_BIN = 16_384


@dataclass(frozen=True)
class MixConfig:
    """Source weights, token budget and shard layout for a mix.

    ``weights`` is either a mapping by source, where unlisted sources get 0, or a sequence that is cycled over the
    sources in code point order, nulls last. ``budget`` is a multiple of the total token count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 1.0
    block_tokens: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        is_negative = min(*weights, self.budget, self.max_repeats) < 0
        if not weights or is_negative or min(self.block_tokens, self.shard_blocks) < 1:
            raise ValueError(f"{self} is out of range")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Assign token spans of each ``text`` to shards. Each input row produces one output row, including duplicates.

    Returns ``doc_id``, its ``size``, its source's ``source_size`` and ``target``, ``taken`` (tokens sampled, counting
    repeats), ``source``, the ``document`` key, and the sampled ``spans``: ``shard``, zero-based ``first_token`` and
    ``n_tokens``. Each source's sampled total is within one token of its target, however small the target is.

    A null or empty text has size 0 and no spans. A null source is treated like any other, and ids may be null. Tied
    quotients go to the source that sorts first. The result doesn't depend on row order or partitioning. A long text may
    span many shards. Empty input gives empty output, and other columns are ignored regardless of their names.
    """
    sizes = docs.select(
        "doc_id",
        "source",
        document_key(),
        size(words("text")).cast("bigint").alias("size"),
    )
    sizes, num_docs = materialize_with(
        sizes.withColumn("row_id", monotonically_increasing_id()), count("*")
    )
    sources = _with_sampling_offsets(
        materialize(compute_source_targets(sizes, config)), config
    )
    spans = _assign_spans_to_shards(
        _assign_document_offsets(sizes, num_docs, sources, config.seed),
        compute_shard_quotas(sources, config),
        config,
    )
    doc_spans = spans.groupBy("row_id").agg(
        F.sum("n_tokens").alias("taken"),
        sort_array(collect_list(struct("shard", "first_token", "n_tokens"))).alias(
            "spans"
        ),
    )
    return join_summary(
        sizes.join(doc_spans, "row_id", "left"), sources, "source", match_nulls=True
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "document",
        "coalesce(spans, array()) AS spans",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Run :func:`plan_mix` and add the ``text`` of each span, preserving whitespace within the span."""
    plan, is_selective = materialize_with(
        plan_mix(docs, config), 2 * count_if(col("taken") > 0) < count("*")
    )
    texts = docs.select(document_key(), "text")
    if is_selective:
        texts = bloom_prefilter(texts, plan.filter("taken > 0"), "document")
    plan_with_text = plan.join(texts.dropDuplicates(["document"]), "document", "left")

    def with_text(span: Column) -> Column:
        tokens = regexp_extract_all("text", lit(f"{SPACE}*+{NON_SPACE}++{SPACE}*+"), 0)
        excerpt = array_join(
            F.slice(
                tokens,
                span["first_token"].cast("int") + 1,
                span["n_tokens"].cast("int"),
            ),
            "",
        )
        return span.withField(
            "text",
            when(span["n_tokens"] == col("size"), col("text")).otherwise(excerpt),
        )

    return plan_with_text.withColumn("spans", transform("spans", with_text)).drop(
        "text", "document"
    )


def compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_size`` and ``target`` per ``source``, redistributing any source's shortfall by weight.

    Redistribution converges to a single rate of tokens per unit of weight. For each k, assume that only the first k
    sources to run out are exhausted and the rest share the remaining budget. The true rate is the maximum over all k.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    supply = col("source_size") * float(config.max_repeats)
    sources = sources.withColumns({"weight": _source_weight(config), "supply": supply})
    exhaustion_window = Window.orderBy(
        try_divide("supply", "weight").asc_nulls_last(), "source"
    )
    preceding_window = exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = exhaustion_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def subtract_preceding(total: Column, col_name: str) -> Column:
        return total - coalesce(F.sum(col_name).over(preceding_window), lit(0))

    budget = F.sum("source_size").over(full_window) * float(config.budget)
    rate = try_divide(
        subtract_preceding(budget, "supply"),
        subtract_preceding(F.sum("weight").over(full_window), "weight"),
    )
    source_rates = sources.withColumn(
        "rate", when(col("weight") > 0, rate).otherwise(0)
    )
    target = least("supply", col("weight") * F.max("rate").over(full_window))
    return source_rates.select("source", "source_size", target.alias("target"))


def compute_shard_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each nonzero block ``quota`` per ``shard`` and ``source``. ``held`` counts its blocks in earlier shards.

    A source's quotient decreases with every slot, so assigning slots one at a time is equivalent to sorting all
    quotients. The sort is range-partitioned, so the work scales with the number of slots, not of sources or shards.
    """
    num_blocks = F.ceil(F.round("target") / config.block_tokens).alias("blocks")
    batches = split_into_batches(
        sources.select("source", "target", num_blocks).filter("blocks > 0"), "blocks"
    )
    repartitioned = batches.repartition(
        sources.sparkSession.sparkContext.defaultParallelism, "source", "_batch"
    )
    slots = repartitioned.selectExpr(
        "source", "target", "explode(sequence(_batch, _batch + blocks - 1)) AS seat"
    )
    quotients = slots.selectExpr(
        "seat",
        "-target / (2 * seat + 1) AS lateness",
        "source IS NULL AS is_null",
        "source",
    )
    ranked = with_row_number(quotients, [], ["lateness", "is_null", "source"], "place")
    by_shard = ranked.groupBy(
        expr(f"(place - 1) DIV {config.shard_blocks} AS shard"), "source"
    )
    return by_shard.agg(count("*").alias("quota"), F.min("seat").alias("held"))


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array(*(lit(float(weight)) for weight in config.weights))[
        source_index % len(config.weights)
    ]


def _with_sampling_offsets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``start``, the token offset of its first sampled block, and its exclusive ``stop`` offset."""
    num_blocks = greatest(F.ceil(col("source_size") / config.block_tokens), lit(1))
    start = pmod(xxhash64(lit(config.seed), "source"), num_blocks) * config.block_tokens
    sample_size = least(
        F.round("target").cast("bigint"), floor(col("source_size") * config.max_repeats)
    )
    return sources.withColumns({"start": start, "stop": start + sample_size})


def _assign_document_offsets(
    sizes: DataFrame, num_docs: int, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's ``offset`` in its source, using running sums within and across about sqrt(n) hash ranges."""
    sort_hash = xxhash64(lit(seed), "document")
    hashed = sizes.filter("size > 0").withColumn("draw", sort_hash)
    hashed = hashed.withColumn(
        "range", shiftright("draw", 64 - isqrt(num_docs + 1).bit_length())
    )
    ranges = hashed.groupBy("source", "range").agg(F.sum("size").alias("tokens"))
    range_offset = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("tokens")
    ranges = join_summary(
        ranges.select("source", "range", range_offset.alias("before")),
        sources,
        "source",
        match_nulls=True,
    )
    range_window = Window.partitionBy("source", "range").orderBy(
        "draw", "document", "row_id"
    )
    joined = join_summary(hashed, ranges, ["source", "range"], match_nulls=True)
    return joined.withColumn(
        "offset", col("before") + F.sum("size").over(range_window) - col("size")
    )


def _assign_spans_to_shards(
    doc_offsets: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Intersect each document's token range, once per epoch over its source, with the shards' quota ranges.

    This is a binned range join on the source's token offsets. To avoid duplicates, an overlap is kept only in the bin
    where it starts.
    """
    block_size = config.block_tokens
    bin_size = _TOKENS_PER_BIN

    def explode_bins(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins = expr(
            f"explode(sequence({start_col} DIV {bin_size}, ({end_col} - 1) DIV {bin_size}))"
        )
        return ranges.filter(f"{start_col} < {end_col}").withColumn("bin", bins)

    doc_ranges = doc_offsets.withColumn(
        "lap", expr(f"explode(sequence(0, {ceil(config.max_repeats)}))")
    ).selectExpr(
        "row_id",
        "source",
        "offset + lap * source_size - start AS origin",
        "greatest(origin, 0) AS low",
        "least(origin + size, stop - start) AS high",
    )
    shard_ranges = quotas.selectExpr(
        "source",
        "shard",
        f"held * {block_size} AS opens",
        f"(held + quota) * {block_size} AS closes",
    )
    # Force a sort-merge join: the planner estimates the bins from the small sources table and would broadcast them.
    join_sides = explode_bins(doc_ranges, "low", "high"), explode_bins(
        shard_ranges, "opens", "closes"
    ).hint("merge")
    overlaps = join_summary(
        *join_sides, ["source", "bin"], "inner", match_nulls=True
    ).withColumns({"first": greatest("low", "opens"), "end": least("high", "closes")})
    deduplicated = overlaps.filter(f"first < end AND first DIV {bin_size} = bin")
    return deduplicated.selectExpr(
        "row_id", "shard", "first - origin AS first_token", "end - first AS n_tokens"
    )
