"""Group rare spelling variants of a word under its frequent, canonical spelling.

A word's multiset of letters is encoded as a binary vector with one dimension for the first a, one for the second a, and
so on. A single edit changes at most two dimensions. PartEnum partitions the dimensions and enumerates the ways to omit
as many parts as may differ, so two such vectors share at least one of these signatures. Words are self-joined on their
signatures, and each candidate pair is verified.

Letter counts cannot distinguish anagrams, so signatures are scoped to a candidate group, initially all words of one
length. Oversized groups are split by prefix and suffix, without losing any pair at edit distance 1.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from rackledger.llm.expressions import null_to_empty
from rackledger.operators.chains import traverse_parent_chains
from rackledger.operators.columns import union_by_name
from rackledger.operators.joins import join_summary
from rackledger.operators.rows import with_optimizer_barrier
from rackledger.scratch import materialize, materialize_with_cleanup, materialize_with

LETTER_PATTERN = r"[A-Za-z\xC0-\xFF]"

# The dimensions are XOR-folded into this many bits, which never increases the Hamming distance.
_VECTOR_BITS = 63


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that divides the bits round-robin into ``partitions`` of ``parts`` each.

    Groups with more than ``crowd`` words are split. These settings affect the number of signatures and candidate
    pairs, but never the result.
    """

    partitions: int = 1
    parts: int = 4
    crowd: int = 2048

    def masks(self) -> list[int]:
        """Return each signature's bitmask. Vectors within Hamming distance 2 are equal under at least one mask."""
        total_parts = self.partitions * self.parts
        part_masks = [
            sum(1 << bit for bit in range(part, _VECTOR_BITS, total_parts))
            for part in range(total_parts)
        ]
        parts_per_signature = max(self.parts - 2 // self.partitions, 0)
        masks_by_partition = (
            part_masks[partition :: self.partitions]
            for partition in range(self.partitions)
        )
        return [
            sum(subset)
            for parts in masks_by_partition
            for subset in combinations(parts, parts_per_signature)
        ]

    def masks_for_one_bit(self) -> list[int]:
        """Return a small subset of :meth:`masks` sufficient for distance 1: each bit is excluded by at least one."""
        selected_masks, common_bits = [], 2**_VECTOR_BITS - 1
        while common_bits:
            selected_masks.append(
                min(self.masks(), key=lambda mask: (mask & common_bits).bit_count())
            )
            common_bits &= selected_masks[-1]
        return selected_masks


def extract_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """Return a ``doc_id``, ``word`` row for each maximal run of at least ``min_length`` letters in the full ``text``.

    Only A-Z are lower-cased. Null or empty text produces no words, and duplicate rows are not deduplicated. Other
    columns are ignored regardless of name.
    """
    letter_runs = regexp_extract_all(
        null_to_empty("text"), lit(f"{LETTER_PATTERN}++"), 0
    )
    tokens = docs.select("doc_id", explode(letter_runs).alias("run")).filter(
        length("run") >= min_length
    )
    is_ascii = length("run") == octet_length("run")
    lowercased = when(is_ascii, lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    return tokens.select("doc_id", lowercased.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling.

    Returns one row per word with at least ``min_length`` code points and a frequency ``n`` of at least ``min_count``.
    ``n_near`` counts its neighbours at Levenshtein distance 1, measured in code points. The most frequent neighbour
    (the lexicographically smallest on ties) is the word's ``form`` if its frequency ``form_n`` is at least
    ``dominance`` times ``n``; otherwise both are null. ``root`` is found by following ``form`` transitively, and is the
    word itself if it has no ``form``.

    Null words are skipped, words are never truncated, and empty input gives empty output. Other columns are ignored
    regardless of name.
    """
    if dominance <= 1:
        raise ValueError(
            "with a dominance of 1 or less, two words could be each other's form"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    words = materialize(
        counts.filter(when(col("n") >= min_count, length("word")) >= min_length)
    )
    neighbours = find_one_edit_pairs(words, scheme).selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbour_stats = neighbours.groupBy("word").agg(
        count("*").alias("n_near"),
        expr("min(struct(-other_n AS rarity, other)) AS best"),
    )
    is_dominant = f"-best.rarity >= {dominance} * n"
    word_forms = materialize(
        words.join(neighbour_stats, "word", "left").selectExpr(
            "word",
            f"if({is_dominant}, best.other, NULL) AS form",
            "n",
            "zeroifnull(n_near) AS n_near",
            f"if({is_dominant}, -best.rarity, NULL) AS form_n",
        )
    )
    edges = word_forms.dropna(subset="form").selectExpr(
        "word AS node", "form AS parent", "form AS label", "0 AS weight"
    )
    roots = traverse_parent_chains(edges).selectExpr(
        "node AS word", "last_label AS root"
    )
    return word_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return each pair of the distinct words at edit distance 1 once, as ``word``, ``n``, ``other``, ``other_n``."""
    vectors = words.select("word", "n", _letter_bit_vector(col("word")).alias("vector"))
    members = materialize_with_cleanup(
        partial(_assign_candidate_groups, vectors, scheme.crowd)
    )
    masks = when(col("extra") == 0, _long_array_literal(scheme.masks())).otherwise(
        _long_array_literal(scheme.masks_for_one_bit())
    )
    signature_expr = "xxhash64(group, mask, vector & mask) AS signature"
    signatures = with_optimizer_barrier(
        members.withColumn("mask", explode(masks)).selectExpr(
            signature_expr, "word", "n", "vector", "extra"
        )
    )
    # Both sides reuse one shuffle. The planner estimates one signature per word, so it might broadcast without the hint.
    candidate_pairs = signatures.alias("one").join(
        signatures.alias("two").hint("merge"), "signature"
    )
    verified_pairs = candidate_pairs.filter("""bit_count(one.vector ^ two.vector) <= 2
           AND (one.extra > two.extra OR one.extra + two.extra = 0 AND one.word < two.word)
           AND levenshtein(one.word, two.word, 1) = 1""")
    return verified_pairs.selectExpr(
        "one.word", "one.n", "two.word AS other", "two.n AS other_n"
    ).distinct()


def _letter_bit_vector(word: Column) -> Column:
    def add_letter(acc: Column, letter: Column) -> Column:
        repeat_count = when(acc["letter"] == letter, acc["repeat"] + 1).otherwise(0)
        # This stride maps the first and second occurrences of a-z to distinct bits.
        bit_index = (F.ascii(letter) + repeat_count % _VECTOR_BITS * 27) % _VECTOR_BITS
        bits = acc["bits"].bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
        return struct(
            letter.alias("letter"), repeat_count.alias("repeat"), bits.alias("bits")
        )

    initial_state = expr("struct('' AS letter, 0 AS repeat, 0L AS bits)")
    letters = sort_array(array_remove(split(word, ""), ""))
    return aggregate(letters, initial_state, add_letter, lambda acc: acc["bits"])


def _assign_candidate_groups(words: DataFrame, crowd: int) -> DataFrame:
    """Assign each word to a few candidate groups, so that any two words at edit distance 1 share a ``group``.

    Words in a group have the same length, allowing for one ``extra`` letter, and share a prefix of length ``head`` and
    a suffix of length ``tail``. An edit affects only one half of the middle section, so a group with more than
    ``crowd`` words is split into groups that match on the first half and groups that match on the second. Once the
    middle is a single letter, the group size is bounded by the alphabet.
    """
    group_key = expr(
        "xxhash64(length(word) - extra, head, tail, left(word, head), right(word, tail))"
    )
    middle_len = "(length(word) - extra - head - tail)"
    split_expr = f"stack(2, head + int({middle_len} / 2), tail, head, tail + {middle_len} - int({middle_len} / 2)) AS (head, tail)"
    members = words.selectExpr(
        "*", "explode(array(0, 1)) AS extra", "0 AS head", "0 AS tail"
    )
    finalized = []
    while True:
        members = materialize(members).withColumn("group", group_key)
        group_sizes = members.filter(f"{middle_len} > 1").groupBy("group").count()
        oversized, n_oversized = materialize_with(
            group_sizes.filter(col("count") > crowd).select("group"), count("*")
        )
        if not n_oversized:
            return union_by_name([*finalized, members])
        finalized.append(join_summary(members, oversized, "group", "left_anti"))
        members = join_summary(members, oversized, "group", "left_semi").selectExpr(
            *words.columns, "extra", split_expr
        )


def _long_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")
