"""Near-duplicate detection with SimHash fingerprints, using the pigeonring principle to generate candidate pairs.

Split two fingerprints into a ring of m segments. If their Hamming distance is at most d, there is a start position from
which every chain of l consecutive segments differs in at most l * d / m bits (Qin and Xiao, "Pigeonring: a principle
for faster thresholded similarity search", 2018). With m > 2d, such a chain begins with two equal segments, and one of
the next two is equal as well. These three segments form the join key: 38 bits for d = 2, so unrelated documents rarely
collide even among tens of billions. The chain's prefix thresholds then prune candidates before the full comparison.

Only distinct fingerprints are joined, so any number of exact duplicates collapses to one row. Near duplicates of one
template can still skew a key with distinct fingerprints. Such a bucket is split on its remaining bits until it is small.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, islice, repeat
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rackledger.llm.expressions import document_key, null_to_empty
from rackledger.llm.fingerprints import FINGERPRINT_BITS, as_long, segment_masks
from rackledger.operators.columns import union_by_name
from rackledger.operators.graphs import connected_components
from rackledger.operators.joins import join_summary, split_by_bloom_filter
from rackledger.scratch import materialize, materialize_with

# Maximum number of fingerprints compared pairwise in one bucket. Affects performance only, never the result.
BUCKET_SIZE = 256

_BUCKET_KEYS = ["opening", "mask", "bits"]
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed long.

    A-Z are lower-cased and words are split on ASCII whitespace. A bit is 1 if it is set in the XXH64 of over half the
    shingles, counting duplicates, so a tie gives 0. Text with fewer than ``shingle_words`` words forms a single
    shingle. Null text and text with no words give 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns each row's ``doc_id``, the ``fingerprint`` of its ``text``, and ``component_id``, the minimum id in its
    group. Duplicate rows are preserved, and rows that share an id are each grouped by their own text. Null ids are
    skipped when choosing ``component_id``, so it is null only if all ids in the group are. Null and empty texts share
    one group. Text is never truncated. Empty input gives empty output, and other columns are ignored regardless of name.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    representatives = _find_group_representatives(
        fingerprints, col("doc_id"), max_distance
    )
    return join_summary(fingerprints, representatives, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate each of the :func:`near_duplicate_groups` to the single row with the minimum ``doc_id``.

    Null ids sort last. Ties, such as between duplicate rows, are broken by hashes of the row values. All columns are
    preserved regardless of name. Only the texts of rows that might be dropped are shuffled.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            document_key(),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    representatives = _find_group_representatives(
        fingerprints, struct(isnull("doc_id"), "doc_id", "document"), max_distance
    )
    members = join_summary(
        fingerprints.groupBy("fingerprint", "document").count(),
        representatives,
        "fingerprint",
    )
    flagged_members = members.withColumn(
        "leads", col("document") == col("leader.document")
    )
    duplicate_keys = materialize(
        flagged_members.filter("NOT leads OR count > 1").select("document", "leads")
    )

    candidates, passthrough = split_by_bloom_filter(
        docs.select(document_key(), struct("*").alias("row")),
        duplicate_keys,
        "document",
    )
    tiebreak_window = Window.partitionBy("document").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = (
        candidates.withColumn("place", row_number().over(tiebreak_window))
        .filter("place = 1")
        .drop("place")
    )
    return passthrough.unionByName(
        deduplicated.join(duplicate_keys.filter("NOT leads"), "document", "left_anti")
    ).select("row.*")


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return the unique pairs ``src`` < ``dst`` of distinct ``fingerprint`` values within ``max_distance`` bits."""
    ring = _SegmentRing(max_distance)
    masked = fingerprints.select(
        "fingerprint", posexplode(ring.masks()).alias("opening", "mask")
    )
    bucketed = union_by_name(
        _split_oversized_buckets(masked, max_distance, bucket_size)
    )
    # Force a sort-merge join: the planner underestimates the exploded row count and might choose a broadcast.
    join_sides = [
        bucketed.withColumnRenamed("fingerprint", side).hint("merge")
        for side in ("src", "dst")
    ]
    diff_bits = col("src").bitwiseXOR(col("dst"))
    is_candidate = (col("src") < col("dst")) & (
        ring.first_viable_opening(diff_bits) == col("opening")
    )
    is_within_distance = bit_count(diff_bits) <= max_distance
    return (
        join_sides[0]
        .join(join_sides[1], _BUCKET_KEYS)
        .filter(is_candidate & is_within_distance)
        .select("src", "dst")
        .distinct()
    )


class _SegmentRing:
    """A ring of fingerprint segments. An opening is a start position plus the three segments that form a join key."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )
        self.max_distance = max_distance
        masks = segment_masks(max(5, 2 * max_distance + 1))
        chains = [masks[start:] + masks[:start] for start in range(len(masks))]
        self.openings = [
            (chain, chain[0] | chain[1] | third_mask)
            for chain in chains
            for third_mask in chain[2:4]
        ]

    def masks(self) -> Column:
        return array(*(as_long(key_mask) for _, key_mask in self.openings))

    def first_viable_opening(self, diff_bits: Column) -> Column:
        """Return the index of the first matching opening whose chain meets all prefix thresholds, or null."""
        viable_indices = (
            when(
                (diff_bits.bitwiseAND(as_long(key_mask)) == 0)
                & self._keeps_budgets(diff_bits, chain),
                index,
            )
            for index, (chain, key_mask) in enumerate(self.openings)
        )
        return coalesce(*viable_indices)

    def _keeps_budgets(self, diff_bits: Column, chain: list[int]) -> Column:
        threshold_checks = (
            bit_count(diff_bits.bitwiseAND(as_long(prefix_mask)))
            <= length * self.max_distance // len(chain)
            for length, prefix_mask in enumerate(accumulate(chain[:-1], or_), 1)
        )
        return reduce(and_, threshold_checks)


def _split_oversized_buckets(
    masked: DataFrame, max_distance: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Bucket each ``fingerprint`` by its ``bits`` under ``mask``, and iteratively split oversized buckets.

    The bits outside an oversized bucket's mask are assigned round-robin to d + 1 parts. Fingerprints within distance d
    match on at least one part, so they share a bucket under the mask extended with that part, and no pair is lost. A
    bucket with at most d bits outside its mask is not split, since all its pairs are matches.
    """
    free_bits = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (mask & bit) = 0)"
    part_bits = (
        f"filter({free_bits}, (bit, number) -> number % {max_distance + 1} = part)"
    )
    refined_masks = f"transform(sequence(0, {max_distance}), part -> aggregate({part_bits}, mask, (wider, bit) -> wider | bit))"
    while True:
        bucketed = masked.withColumn("bits", expr("fingerprint & mask"))
        bucket_counts = (
            bucketed.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(f"count > {bucket_size} AND bit_count(~mask) > {max_distance}")
        )
        oversized, n_oversized = materialize_with(
            bucket_counts.selectExpr(*_BUCKET_KEYS, f"{refined_masks} AS finer"),
            count("*"),
        )
        if not n_oversized:
            yield bucketed
            return
        flagged = materialize(join_summary(bucketed, oversized, _BUCKET_KEYS))
        yield flagged.filter("finer IS NULL").drop("finer")
        masked = flagged.select(
            "fingerprint", "opening", explode("finer").alias("mask")
        )


def _find_group_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum ``sort_key`` in its group as ``leader``."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    components = connected_components(
        find_similar_fingerprint_pairs(distinct_fingerprints, max_distance)
    )
    members = components.selectExpr(
        "explode(array(node, group_id)) AS fingerprint", "group_id"
    ).distinct()
    representatives = (
        distinct_fingerprints.join(members, "fingerprint")
        .groupBy("group_id")
        .agg(F.min("leader").alias("leader"))
    )
    member_representatives = join_summary(members, representatives, "group_id").drop(
        "group_id"
    )
    return distinct_fingerprints.join(members, "fingerprint", "left_anti").unionByName(
        member_representatives
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_weights = np.zeros(FINGERPRINT_BITS, np.int64)
    while (hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - hash_batch.size
    return int.from_bytes(
        np.packbits(bit_weights > 0, bitorder="little").tobytes(), "little", signed=True
    )
