import math
import random
from collections import Counter

import pytest
import regex
from xxhash import xxh64_intdigest

from rackledger.llm import decontamination
from rackledger.llm.corpus import read_table
from rackledger.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from rackledger.llm.queries import benchmark_leaks
from tests.comparing import assert_same_rows, records, to_sorted_tuples
from tests.llm.corpus_builder import EDGE_CASE_ROWS, documents, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"
INSTRUCTION = "answer the following question with a single word"


def shingles(text: str | None, width: int) -> list[int]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").upper())
    hashes = []
    for start in range(max(len(words) - width + 1, bool(words))):
        hashes.append(42)
        for word in words[start : start + width]:
            hashes[-1] = xxh64_intdigest(word.encode(), hashes[-1])
    return hashes


def simhash(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_leaks(
    rows: list[tuple], items: list[tuple], config: MatchConfig
) -> list[tuple]:
    """Find leaks by brute force, comparing every document window with every benchmark item."""
    hashed_items = {
        (item_id, tuple(shingles(text, config.shingle_words)))
        for item_id, text in items
    }
    distinct_items = {item for _, item in hashed_items if item}
    doc_freq = Counter(shingle for item in distinct_items for shingle in set(item))

    def weighted_jaccard(window: list[int], item: tuple[int, ...]) -> float:
        def sum_idf_weights(bag: Counter) -> int:
            frequencies = (
                doc_freq[shingle] if shingle in item else 1
                for shingle in bag.elements()
            )
            return sum(
                round(1000 * math.log1p(len(distinct_items) / frequency))
                for frequency in frequencies
            )

        return sum_idf_weights(Counter(window) & Counter(item)) / sum_idf_weights(
            Counter(window) | Counter(item)
        )

    leaks = []
    for doc_id, text in rows:
        doc_shingles = shingles(text, config.shingle_words)
        for item_id, item in (pair for pair in hashed_items if pair[1]):
            windows = (
                doc_shingles[start : start + len(item)]
                for start in range(max(len(doc_shingles) - len(item), 0) + 1)
            )
            candidates = [
                (similarity, (simhash(window) ^ simhash(item)).bit_count(), start)
                for start, window in enumerate(windows)
                if (similarity := weighted_jaccard(window, item))
                >= config.min_similarity
            ]
            if matches := [match for match in candidates if match[1] <= config.radius]:
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        *max(matches, key=lambda match: (match[0], -match[2])),
                    )
                )
    return leaks


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    texts = [generate_text(n_words, 100 + n_words) for n_words in (5, 12, 30, 31, 90)]
    texts += [f"{INSTRUCTION} {generate_text(20, seed)}" for seed in (1, 2, 3)] + [
        "tick tock " * 10
    ]
    edge_cases = [
        (2, texts[2]),
        (20, texts[2].upper()),
        (None, texts[3]),
        (21, None),
        (22, "?"),
        (23, "one"),
    ]
    return [*enumerate(texts), *edge_cases]


@pytest.fixture(scope="module")
def rows(items) -> list[tuple]:
    """Build documents containing benchmark items that are intact, truncated or have one word replaced."""
    rng, injected = random.Random(0), []
    for doc_id in range(100, 172):
        words = items[doc_id % 9][1].split()
        if doc_id % 4 == 1:
            words[rng.randrange(len(words))] = "changed"
        passage = " ".join(words[: -rng.randint(1, 6)] if doc_id % 4 == 2 else words)
        padding = [
            generate_text(rng.choice([0, 15]), doc_id + seed_offset)
            for seed_offset in (0, 1000)
        ]
        text = f"{padding[0]}\n{passage.title().replace(' ', ', ')}! {padding[1]} "
        injected.append((doc_id, text * 2 if doc_id % 5 == 4 else text))
    return [
        *EDGE_CASE_ROWS[:-1],
        *injected,
        injected[0],
        (None, injected[3][1]),
        (7, injected[4][1]),
        (99, INSTRUCTION),
    ]


@pytest.mark.parametrize(
    ("matching", "screen", "broadcast_entries"),
    [
        (MatchConfig(), True, 10**6),
        (MatchConfig(), False, 10**6),
        (MatchConfig(2, 0.6, radius=64), True, 0),
        (MatchConfig(2, 0.6, radius=7), True, 0),
    ],
)
def test_leaks_match_brute_force(
    spark, rows, items, matching, screen, broadcast_entries, monkeypatch
):
    monkeypatch.setattr(decontamination, "BROADCAST_ENTRIES", broadcast_entries)
    actual = records(
        find_leaks(
            documents(spark, rows),
            documents(spark, items, ITEMS_SCHEMA),
            matching,
            screen,
        )
    )
    expected = expected_leaks(rows, items, matching)
    assert any(similarity < 1 for _, _, similarity, _, _ in expected)
    assert_same_rows(
        [(row["doc_id"], *leak.values()) for row in actual for leak in row["leaks"]],
        expected,
    )
    assert len(actual) == len(rows) and all(
        row["contaminated"] == bool(row["leaks"]) for row in actual
    )


def test_default_hamming_radius_keeps_all_similarity_matches(spark):
    # A synthetic benchmark item, plus copies that each have one interior word deliberately replaced.
    words = generate_text(50, 50).split()
    items = [(1, " ".join(words))]
    rows = [
        (n, " ".join([*words[: 5 + n % 40], f"changed{n}", *words[6 + n % 40 :]]))
        for n in range(4000)
    ]
    expected = expected_leaks(rows, items, MatchConfig(radius=64))
    assert (
        len(expected) == len(rows)
        and max(distance for _, _, _, distance, _ in expected) > 14
    )

    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    assert_same_rows(
        find_leaks(docs_df, benchmark_df).selectExpr("doc_id", "inline(leaks)"),
        expected,
    )
    assert drop_contaminated(docs_df, benchmark_df).isEmpty()


def test_drops_only_contaminated_rows_regardless_of_length(spark, items):
    contaminated_rows = [
        (7, items[2][1]),
        (None, items[3][1]),
        (9, f"{generate_text(70_000, 3)} {items[1][1]}"),
    ]
    clean_rows = [row for row in EDGE_CASE_ROWS if row[1] != "One"]
    result_df = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows),
        documents(spark, items, ITEMS_SCHEMA),
    )
    assert_same_rows(result_df, documents(spark, clean_rows))


def test_empty_inputs_have_no_leaks(spark, items):
    assert find_leaks(
        documents(spark, []), documents(spark, items, ITEMS_SCHEMA)
    ).isEmpty()
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), documents(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)


def test_finds_all_benchmark_items_in_sample(spark, sample):
    docs, benchmark = (
        to_sorted_tuples(read_table(spark, sample, name))
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc[0], item_id)
        for doc in docs
        for item_id, text in benchmark
        if text.upper() in doc[1].upper()
    }
    leaks_df = benchmark_leaks(spark, sample).selectExpr(
        "doc_id", "explode(leaks.item_id)"
    )
    assert set(to_sorted_tuples(leaks_df)) == expected != set()
