"""Tests for grouping spelling variants. The misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, permutations
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest

from rackledger.llm.queries import spelling_variants
from rackledger.llm.spelling_variants import PartEnum, group_spellings, extract_words
from tests.comparing import assert_same_rows
from tests.llm.corpus_builder import EDGE_CASE_ROWS, documents, lower_ascii


def extract_letter_runs(text):
    return re.findall("[A-Za-zÀ-ÿ]+", lower_ascii(text))


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_length = len(commonprefix([left, right]))
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(left) == len(right)) :]
    )


def expected_groups(occurrences, min_length=7):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if n >= 2 and len(word) >= min_length
    }
    neighbors = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if abs(len(left) - len(right)) <= 1 and is_within_one_edit(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def run_group_spellings(spark, words, **options):
    return group_spellings(
        documents(spark, [(word,) for word in words], "word string"), **options
    )


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(1, 3), PartEnum(1, 7), PartEnum(2, 3), PartEnum(3, 1)],
)
def test_every_bit_pair_is_excluded_by_some_signature_mask(scheme):
    for first, second in combinations(range(63), 2):
        assert any(not mask & (1 << first | 1 << second) for mask in scheme.masks())
    assert all(
        any(not mask & 1 << bit for mask in scheme.masks_for_one_bit())
        for bit in range(63)
    )


def test_corrections_require_tenfold_frequency_and_resolve_to_root(spark):
    counts = {
        "abcdefg": 2,
        "abcdefgh": 20,
        "abcdefgé": 20,
        "abcdexgh": 200,
        "abcdefz": 3,
        "bacdefg": 2,
        "abcdefq": 1,
    }
    assert_same_rows(
        run_group_spellings(
            spark, [*Counter(counts).elements(), None, None, "abcdef", "abcdef"]
        ),
        [
            ("abcdefg", "abcdefgh", "abcdexgh", 2, 3, 20),
            ("abcdefgh", "abcdexgh", "abcdexgh", 20, 3, 200),
            ("abcdefgé", None, "abcdefgé", 20, 2, None),
            ("abcdexgh", None, "abcdexgh", 200, 1, None),
            ("abcdefz", None, "abcdefz", 3, 1, None),
            ("bacdefg", None, "bacdefg", 2, 0, None),
        ],
    )


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(2, 3, crowd=40), PartEnum(1, 5, crowd=1)]
)
def test_splitting_skewed_anagram_buckets_preserves_all_pairs(spark, scheme):
    rng = random.Random(3)
    vocabulary = {"".join(rng.choices("abÿ", k=rng.randint(1, 8))) for _ in range(1500)}
    vocabulary |= {
        "sharedhead" + "".join(letters)
        for size in (4, 5)
        for letters in permutations("aeixy", size)
    }
    words = [
        word
        for word in sorted(vocabulary)
        for _ in range(rng.choice([2, 2, 2, 3, 20, 200]))
    ]
    assert_same_rows(
        run_group_spellings(spark, words, min_length=1, scheme=scheme),
        expected_groups(words, min_length=1),
    )


def test_groups_match_brute_force_on_edge_case_documents(spark):
    texts = [
        "ÉCOLIERS Écoliers écoliers écoliers a×b÷cdef A×B÷CDEF-abcdefgĀhij,abcdefg1",
        "x" * 5000,
        "x" * 5001,
    ]
    rows = [*EDGE_CASE_ROWS, *((20, text) for text in texts * 2)]
    expected = expected_groups(
        word for _, text in rows for word in extract_letter_runs(text)
    )
    assert_same_rows(group_spellings(extract_words(documents(spark, rows))), expected)


def test_empty_input_returns_no_groups(spark):
    assert group_spellings(extract_words(documents(spark, []))).count() == 0


def test_groups_match_brute_force_on_sample_data(spark, small_sample):
    texts = pq.read_table(f"{small_sample}/documents.parquet")["text"].to_pylist()
    expected = expected_groups(
        word for text in texts for word in extract_letter_runs(text)
    )
    assert_same_rows(spelling_variants(spark, small_sample), expected)
