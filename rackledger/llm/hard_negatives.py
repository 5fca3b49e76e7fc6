"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Every anchor is scored exactly against every row using :mod:`~rackledger.llm.four_russians`. Anchors and rows are
hash-partitioned by id into blocks of bounded size, so frequent labels or vectors cannot cause skew. Each pair of anchor
block and row block is scored within one task, which emits only its top-k matches. Nothing is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rackledger.llm.four_russians import GROUP_SIZE, bit_planes, inner_products
from rackledger.scratch import materialize_with

_ANCHORS_PER_TILE = 128
_INT64_INFO = np.iinfo(np.int64)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(
        ["anchor_id", "positive_id", "positive_score", "match_id", "score"], pa.int64()
    )
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and of ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score; anything higher is likely
    mislabelled. Each component x is quantized to ``floor(scale * x)``. A block holds about ``block_values`` components.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    block_values: int = 2**22


@dataclass(frozen=True)
class _BlockGrid:
    """The number of anchor blocks and row blocks, and the padded vector dimension."""

    anchor_blocks: int
    row_blocks: int
    dimensions: int


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from ``vec_id``, ``embedding`` and ``label`` for the rows matching ``is_anchor``.

    Scores are integer inner products. Matches are ranked by descending score, then ascending id. Positives are the
    top-ranked other rows with the anchor's label. Negatives are the top-ranked rows with a different label within a
    positive's score band, so a positive scoring below zero has none. Returns ``anchor_id``, ``positive_id``, the
    negative's 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component, or a non-finite component, are dropped. Rows are deduplicated by
    id, keeping the minimum by label and vector. Short and empty vectors are zero-padded. Pairs whose score overflows
    64 bits are skipped. Empty input returns no rows, and extra columns are ignored regardless of name.
    """
    rows, grid = _prepare_embeddings(embeddings, is_anchor, config)
    anchors = rows.where("is_anchor").drop("is_anchor")
    unbounded_band = _score_band(
        lit(0), lit(0), lit(_INT64_INFO.min + 1), lit(_INT64_INFO.max)
    )
    positives = _best_matches(
        anchors.withColumn("bands", array(unbounded_band)),
        rows,
        grid,
        config,
        same_label=True,
    )

    one_percent = col("score").cast("decimal(21, 2)") / 100
    low = F.ceil(one_percent * config.min_percent)
    high = floor(one_percent * config.max_percent)
    band = _score_band(
        col("match_id"), col("score"), low, least(high, lit(_INT64_INFO.max))
    )
    by_anchor = positives.where(low <= high).groupBy(col("anchor_id").alias("id"))
    bands = by_anchor.agg(collect_list(band).alias("bands"))
    return _best_matches(
        anchors.join(bands, "id"), rows, grid, config, same_label=False
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "match_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig
) -> tuple[DataFrame, _BlockGrid]:
    is_finite = forall(
        "embedding",
        lambda value: F.abs(value.cast("double") * config.scale) < float("inf"),
    )
    valid_rows = embeddings.where(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    )
    row = struct(
        "label",
        col("embedding").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    deduplicated = valid_rows.groupBy(col("vec_id").cast("bigint").alias("id")).agg(
        F.min(row).alias("row")
    )
    rows, row_count, anchor_count, max_dimensions = materialize_with(
        deduplicated.select("id", "row.*"),
        count("*"),
        count_if("is_anchor"),
        F.max(size("vector")),
    )
    dimensions = ceil((max_dimensions or 1) / GROUP_SIZE) * GROUP_SIZE
    # Count a tile's scores as extra dimensions, since they use the same amount of memory.
    rows_per_block = max(config.block_values // (dimensions + _ANCHORS_PER_TILE), 1)
    anchor_blocks = max(ceil(anchor_count / rows_per_block), 1)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows, _BlockGrid(
        anchor_blocks,
        max(ceil(row_count / rows_per_block), ceil(cores / anchor_blocks)),
        dimensions,
    )


def _score_band(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    """Build the inclusive score range to search for a given positive."""
    band_type = (
        "struct<positive_id bigint, positive_score bigint, low bigint, high bigint>"
    )
    return struct(positive_id, positive_score, low, high).cast(band_type)


def _best_matches(
    anchors: DataFrame,
    rows: DataFrame,
    grid: _BlockGrid,
    config: MiningConfig,
    same_label: bool,
) -> DataFrame:
    """Return the top-k same-label or different-label matches per anchor and band, with ``rank``. Excludes self-matches."""
    top_k = config.positives if same_label else config.negatives
    num_cells = grid.anchor_blocks * grid.row_blocks
    first_anchor_cell = pmod(xxhash64("id"), lit(grid.anchor_blocks)) * grid.row_blocks
    first_row_cell = pmod(xxhash64("id"), lit(grid.row_blocks))

    def group_by_cell(df: DataFrame, cell_ids: Column):
        num_partitions = min(
            num_cells, 64 * rows.sparkSession.sparkContext.defaultParallelism
        )
        replicated = df.withColumn("cell", explode(cell_ids.cast("array<int>")))
        return replicated.repartitionById(num_partitions, "cell").groupBy("cell")

    def search(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        batches = _search_cell(
            anchor_block, row_block, grid.dimensions, config.scale, top_k, same_label
        )
        return pa.Table.from_batches(batches, _MATCH_SCHEMA).combine_chunks()

    grouped_anchors = group_by_cell(
        anchors, sequence(first_anchor_cell, first_anchor_cell + grid.row_blocks - 1)
    )
    candidates = rows.selectExpr("id AS id", "label AS label", "vector AS vector")
    grouped_candidates = group_by_cell(
        candidates, sequence(first_row_cell, lit(num_cells - 1), lit(grid.row_blocks))
    )
    matches = grouped_anchors.cogroup(grouped_candidates).applyInArrow(
        search, from_arrow_schema(_MATCH_SCHEMA)
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        desc("score"), "match_id"
    )
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= top_k
    )


def _search_cell(
    anchors: pa.Table,
    rows: pa.Table,
    dimensions: int,
    scale: int,
    top_k: int,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    if not anchors.num_rows or not rows.num_rows:
        return
    # Sort rows by id so that argmax breaks ties in favour of the smallest id.
    anchors = anchors.sort_by("label").combine_chunks()
    rows = rows.sort_by("id").combine_chunks()
    labels = anchors["label"].unique()
    ids = rows["id"].to_numpy()
    row_labels = pc.index_in(rows["label"], labels).fill_null(-1).to_numpy()
    planes = bit_planes(_quantize(rows["vector"].chunk(0), dimensions, scale))
    for tile in anchors.to_batches(_ANCHORS_PER_TILE):
        tile_labels = pc.index_in(tile["label"], labels).to_numpy()
        tile_ids = tile["id"].to_numpy()
        candidate_filter = (
            np.isin(row_labels, tile_labels) if same_label else slice(None)
        )
        if not len(candidate_ids := ids[candidate_filter]):
            continue
        scores = inner_products(
            _quantize(tile["vector"], dimensions, scale), planes[:, :, candidate_filter]
        )
        if scores.dtype.hasobject:
            scores = np.where(
                np.abs(scores) <= _INT64_INFO.max, scores, _INT64_INFO.min
            ).astype(np.int64)
        label_match = tile_labels[:, None] == row_labels[candidate_filter]
        scores[
            (
                ~label_match | (tile_ids[:, None] == candidate_ids)
                if same_label
                else label_match
            )
        ] = np.iinfo(scores.dtype).min
        yield from _top_k_per_band(tile, scores, candidate_ids, top_k)


def _top_k_per_band(
    tile: pa.RecordBatch, scores: np.ndarray, ids: np.ndarray, top_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``top_k`` matches per band for a tile of anchors. The dtype's minimum is a sentinel for masked scores."""
    limits = np.iinfo(scores.dtype)
    bands = pa.Table.from_struct_array(tile["bands"].flatten())
    for batch in bands.append_column(
        "owner", pc.list_parent_indices(tile["bands"])
    ).to_batches(_ANCHORS_PER_TILE):
        positive_id, positive_score, low, high, anchor_idx = (
            column.to_numpy() for column in batch.columns
        )
        band_scores = scores[anchor_idx]
        band_idx = np.arange(len(anchor_idx))
        np.putmask(
            band_scores,
            band_scores
            > high.clip(limits.min, limits.max).astype(band_scores.dtype)[:, None],
            limits.min,
        )
        for _ in range(top_k):
            best_idx = band_scores.argmax(axis=1)
            score = band_scores[band_idx, best_idx].astype(np.int64)
            band_scores[band_idx, best_idx] = limits.min
            columns = [
                tile["id"].take(anchor_idx),
                positive_id,
                positive_score,
                ids[best_idx],
                score,
            ]
            yield pa.record_batch(columns, schema=_MATCH_SCHEMA).filter(
                (score > limits.min) & (score >= low)
            )


def _quantize(vectors: pa.ListArray, dimensions: int, scale: int) -> np.ndarray:
    padded = np.zeros((len(vectors), dimensions))
    padded[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.floor(padded * scale)
