"""Detect benchmark contamination by comparing each item with same-sized sliding windows over the documents.

Every window with as many shingles as some item gets a SimHash fingerprint. A multi-index of the items' fingerprints is
probed block by block to find all matches within ``radius`` bits (Norouzi et al., "Fast search in Hamming space with
multi-index hashing", 2012). A candidate is a leak if its exact weighted Jaccard similarity with the item is at least
``min_similarity``.

With one window per word and item size, there are far too many to look up. A prefilter skips windows with too few
benchmark shingles to reach the similarity threshold. It doesn't track individual items and never changes the result.

Texts are tokenized into case-insensitive runs of letters and digits. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrays_zip,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from rackledger.functions.arrays import let
from rackledger.llm.expressions import document_key, null_to_empty
from rackledger.llm.fingerprints import (
    FINGERPRINT_BITS,
    as_long,
    segment_masks,
    to_signed_long,
)
from rackledger.operators.joins import (
    join_summary,
    bloom_prefilter,
    split_by_bloom_filter,
)
from rackledger.operators.rows import with_optimizer_barrier
from rackledger.scratch import materialize

# Broadcast the prefilter's lookup table if it has at most this many entries (about 40 bytes each).
BROADCAST_ENTRIES = 1_000_000

_FLIPS_PER_BLOCK = 2
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class MatchConfig:
    """Shingle size and thresholds for leak detection.

    At a similarity of 0.8, fingerprints differ in about 10 bits, and in more than 20 for about 1 in 3,000 windows. A
    lower similarity needs a larger ``radius``. With a radius of 64, only the similarity threshold applies.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius <= FINGERPRINT_BITS
        ):
            raise ValueError(f"{self} is out of range")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    screen: bool = True,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``leaks`` (sorted by item) for each row of ``docs``.

    A leak is the best-matching window for one item: ``item_id``, ``similarity``, the Hamming ``distance`` between the
    fingerprints, and the window's 0-based ``first_word``. Ties on similarity go to the earliest window.

    ``benchmark`` has ``item_id`` and ``text``. Shingles shared by many item texts are down-weighted, so a common
    instruction isn't flagged as a leak. A text shorter than a shingle becomes one shingle, which matches only the same
    short text. A document shorter than an item is one window. Null texts and texts without words match nothing.
    Duplicate documents are preserved, duplicate items count once, and IDs may be null. ``screen=False`` disables the
    prefilter and fingerprints all windows.

    Text is never truncated. Empty ``docs`` returns no rows, and an empty ``benchmark`` produces no leaks. Extra columns
    are ignored regardless of name.
    """
    leaks_df = _find_best_windows(docs, benchmark, config, screen)
    leak = struct("item_id", "similarity", "distance", "first_word")
    leaks_by_doc_df = leaks_df.groupBy("document").agg(
        sort_array(collect_list(leak)).alias("leaks")
    )
    joined_df = join_summary(
        docs.select("doc_id", document_key()), leaks_by_doc_df, "document"
    )
    return joined_df.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags, without deduplicating. Only Bloom filter hits are shuffled."""
    contaminated_df = materialize(
        _find_best_windows(docs, benchmark, config, screen=True)
        .select("document")
        .distinct()
    )
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    candidates_df, clean_df = split_by_bloom_filter(
        keyed_df, contaminated_df, "document"
    )
    return clean_df.unionByName(
        candidates_df.join(contaminated_df, "document", "left_anti")
    ).select("row.*")


def _find_best_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, screen: bool
) -> DataFrame:
    """Find the best window per ``document`` and item. Items with identical words are searched once, as one ``item``."""
    shingles = _shingles(config.shingle_words)
    shingled_df = with_optimizer_barrier(benchmark.select("item_id", shingles)).filter(
        "size(shingles) > 0"
    )
    shingled_df = shingled_df.withColumn("item", xxhash64("shingles"))
    items_df = materialize(
        _build_idf_weighted_items(shingled_df.select("item", "shingles").distinct())
    )

    texts_df = docs.select(document_key(), "text")
    starts_df = (
        _prefilter_candidate_windows(texts_df, items_df, config)
        if screen
        else _all_candidate_windows(texts_df.select("document", shingles), items_df)
    )
    windows_df = starts_df.withColumn("first_word", explode("starts")).selectExpr(
        "document",
        "size",
        "first_word",
        "slice(shingles, first_word + 1, size) AS window",
    )
    windows_df = materialize(
        windows_df.withColumn("fingerprint", _simhash(col("window")))
    )
    neighbors_df = _join_within_hamming_radius(
        windows_df.select("size", "fingerprint").distinct(), items_df, config.radius
    )
    candidates_df = join_summary(
        windows_df, neighbors_df, ["size", "fingerprint"], "inner"
    )

    pairs_df = join_summary(
        candidates_df, items_df.drop("size", "fingerprint"), "item", "inner"
    )
    scored_df = with_optimizer_barrier(
        pairs_df.select(
            "document",
            "item",
            "distance",
            "first_word",
            _weighted_jaccard().alias("similarity"),
        )
    )
    best_window = max_by(
        struct("similarity", "distance", "first_word"),
        struct("similarity", -col("first_word")),
    )
    verified_df = scored_df.filter(col("similarity") >= config.min_similarity)
    leaks_df = (
        verified_df.groupBy("document", "item")
        .agg(best_window.alias("best"))
        .select("document", "item", "best.*")
    )
    return join_summary(
        leaks_df, shingled_df.select("item", "item_id").distinct(), "item", "inner"
    )


def _word_ngrams(width: int) -> Column:
    """Return all n-grams of ``width`` words in ``text``. A shorter text yields one n-gram, padded with nulls."""

    def build_ngrams(words: Column) -> Column:
        num_ngrams = greatest(size(words) - (width - 1), lit(1))
        return arrays_zip(
            *(F.slice(words, offset + 1, num_ngrams) for offset in range(width))
        )

    # Uppercasing, unlike lowercasing, normalizes both spellings of a sharp s or a final sigma.
    return let(
        regexp_extract_all(upper(null_to_empty("text")), lit(r"[\p{L}\p{M}\p{N}]+"), 0),
        build_ngrams,
    )


def _shingles(width: int) -> Column:
    return transform(_word_ngrams(width), lambda ngram: xxhash64(ngram)).alias(
        "shingles"
    )


def _simhash(shingles: Column) -> Column:
    """Set each bit that is set in over half the hashes. Two bits are counted per pass, in the halves of one long."""

    def compute_bit_pair(bit: Column) -> Column:
        def to_majority_bits(counts: Column) -> Column:
            low = counts.bitwiseAND(2**32 - 1)
            high = shiftright(counts, 32)
            majority_bits = [
                (2 * count > size(shingles)).cast("bigint") for count in (low, high)
            ]
            return call_function(
                "shiftleft", majority_bits[0] + shiftleft(majority_bits[1], 32), bit
            )

        def accumulate_counts(counts: Column, shingle: Column) -> Column:
            return counts + call_function("shiftright", shingle, bit).bitwiseAND(
                2**32 + 1
            )

        return aggregate(shingles, as_long(0), accumulate_counts, to_majority_bits)

    bits = sequence(lit(0), lit(FINGERPRINT_BITS // 2 - 1))
    return aggregate(
        bits,
        as_long(0),
        lambda fingerprint, bit: fingerprint.bitwiseOR(compute_bit_pair(bit)),
    )


def _build_idf_weighted_items(items: DataFrame) -> DataFrame:
    """Compute each item's ``size``, ``fingerprint`` and distinct ``terms``, with IDF weights scaled to integers."""
    num_items = items.count()

    def idf_weight(item_frequency: Column) -> Column:
        return F.round(_WEIGHT_SCALE * log1p(num_items / item_frequency)).cast("bigint")

    terms_df = (
        items.select("item", explode("shingles").alias("shingle"))
        .groupBy("item", "shingle")
        .count()
    )
    weights_df = terms_df.groupBy("shingle").agg(
        idf_weight(F.count("*")).alias("weight")
    )
    term = struct("shingle", "count", "weight")
    weighted_terms_df = (
        join_summary(terms_df, weights_df, "shingle")
        .groupBy("item")
        .agg(collect_list(term).alias("terms"))
    )
    return items.join(weighted_terms_df, "item").select(
        "item",
        size("shingles").alias("size"),
        _simhash(col("shingles")).alias("fingerprint"),
        "terms",
        idf_weight(lit(1)).alias("top_weight"),
    )


def _weighted_jaccard() -> Column:
    """Compute the weighted Jaccard similarity of ``window`` and ``terms`` as multisets.

    Window shingles with no match in the item get the maximum weight, ``top_weight``.
    """

    def count_overlap(term: Column) -> Column:
        return least(
            term["count"],
            size("window") - size(array_remove("window", term["shingle"])),
        )

    def array_sum(values: Column) -> Column:
        return aggregate(values, as_long(0), lambda acc, value: acc + value)

    def weighted_sum(counts: Column) -> Column:
        return array_sum(
            zip_with(counts, "terms.weight", lambda count, weight: count * weight)
        )

    def compute_similarity(overlap_counts: Column) -> Column:
        num_unmatched = size("window") - array_sum(overlap_counts)
        return weighted_sum(overlap_counts) / (
            weighted_sum(col("terms.count")) + num_unmatched * col("top_weight")
        )

    return let(transform("terms", count_overlap), compute_similarity)


def _all_candidate_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per document and item ``size``, with the offsets of all its windows in ``starts``."""
    doc_sizes_df = docs.withColumn(
        "sizes", items.agg(collect_set("size")).scalar()
    ).withColumn("size", explode("sizes"))
    return doc_sizes_df.withColumn(
        "starts", expr("sequence(0, greatest(size(shingles) - size, 0))")
    )


def _prefilter_candidate_windows(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Like :func:`_all_candidate_windows`, but skip windows that can't reach the similarity threshold.

    Shingles missing from an item get the maximum weight, so a window's similarity is at most the fraction of its
    shingles that occur in some item of the same size.
    """
    lookup_df = items.select(
        explode("terms.shingle").alias("shingle"), "size"
    ).distinct()
    ngrams_df = with_optimizer_barrier(texts).select(
        "document", posexplode(_word_ngrams(config.shingle_words)).alias("at", "words")
    )
    shingles_df = ngrams_df.select("document", "at", xxhash64("words").alias("shingle"))
    if (items.agg(F.sum("size")).first()[0] or 0) <= BROADCAST_ENTRIES:
        matched_df = shingles_df.join(broadcast(lookup_df), "shingle")
    else:
        matched_df = join_summary(
            bloom_prefilter(shingles_df, lookup_df, "shingle"),
            lookup_df,
            "shingle",
            "inner",
        )
    positions_df = materialize(
        matched_df.groupBy("document", "size").agg(
            sort_array(collect_set("at")).alias("places")
        )
    )

    candidates_df = with_optimizer_barrier(
        bloom_prefilter(texts, positions_df, "document").select(
            "document", _shingles(config.shingle_words)
        )
    )
    # A window has enough matching shingles if it spans `needed` consecutive entries of `places`.
    min_matches = expr(
        f"greatest(int(ceil({config.min_similarity!r}D * least(size, size(shingles)) - 1e-9)), 1)"
    )
    ranges_sql = """transform(slice(places, needed, size(places)), (last, i) -> named_struct(
        'low', greatest(last - size + 1, coalesce(get(places, i - 1) + 1, 0)),
        'high', least(places[i], greatest(size(shingles) - size, 0))))"""
    starts = expr(
        f"flatten(transform(filter({ranges_sql}, r -> r.low <= r.high), r -> sequence(r.low, r.high)))"
    )
    return (
        candidates_df.join(positions_df, "document")
        .withColumn("needed", min_matches)
        .withColumn("starts", starts)
    )


def _join_within_hamming_radius(
    fingerprints: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join each ``size`` and ``fingerprint`` to every ``item`` of that size within ``radius`` bits, once per pair.

    With b blocks, at least one differs in at most radius // b bits. The index stores every such variant of each item block.
    """
    masks = segment_masks(radius // (_FLIPS_PER_BLOCK + 1) + 1)
    max_flips = radius // len(masks)
    block = explode(array(*map(as_long, masks)))
    flips_sql = ", ".join(
        f"({to_signed_long(mask)}L, {to_signed_long(flip)}L)"
        for mask in masks
        for flip in _submasks(mask, max_flips)
    )
    variants_df = items.selectExpr(
        "item",
        "size",
        "fingerprint AS wanted",
        f"inline(array({flips_sql})) AS (block, flip)",
    )
    index_df = variants_df.selectExpr(
        "item", "size", "wanted", "block", "(wanted & block) ^ flip AS bits"
    )
    probes_df = fingerprints.withColumn("block", block).withColumn(
        "bits", expr("fingerprint & block")
    )

    differing_bits = expr("fingerprint ^ wanted")
    matching_blocks = (
        when(bit_count(differing_bits.bitwiseAND(mask)) <= max_flips, mask)
        for mask in map(as_long, masks)
    )
    # Force a sort-merge join: the planner doesn't know the index has hundreds of rows per item and might broadcast it.
    matched_df = probes_df.join(index_df.hint("merge"), ["size", "block", "bits"])
    matched_df = matched_df.filter(col("block") == coalesce(*matching_blocks))
    neighbors_df = matched_df.withColumn("distance", bit_count(differing_bits)).filter(
        col("distance") <= radius
    )
    return neighbors_df.select("size", "fingerprint", "item", "distance")


def _submasks(mask: int, max_bits: int) -> list[int]:
    bits = [1 << bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]
    return [
        sum(subset)
        for count in range(max_bits + 1)
        for subset in combinations(bits, count)
    ]
