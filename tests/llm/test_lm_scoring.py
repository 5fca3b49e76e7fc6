import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rackledger.llm.corpus import read_table
from rackledger.llm.fingerprints import to_signed_long
from rackledger.llm.lm_scoring import (
    TreeGrowthConfig,
    WordModel,
    train_word_model,
    score_documents,
)
from rackledger.llm.queries import document_likelihoods
from tests.comparing import assert_same_rows, records, to_sorted_tuples
from tests.llm.corpus_builder import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)

# In this synthetic language the next word is random, except after these contexts.
FORCED_TRANSITIONS = {("a", "b"): "c", ("d", "b"): "e", ("e", "a", "f"): "a"}
WORDS = ["", *"abcdef"]
END = WORDS.index("")


def tokens(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), ""]


def expected_baseline(training_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    total = counts.total()
    freqs_by_doc = [
        (doc_id, [counts[token] for token in tokens(text)]) for doc_id, text in rows
    ]
    denominator = total + len(counts) + 1
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            total,
            math.fsum(math.log10((count + 1) / denominator) for count in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]


def sentence(seed: int) -> str:
    rng, words = random.Random(seed), []
    while rng.random() > 0.01:
        words.append(
            FORCED_TRANSITIONS.get(tuple(words[-3:]))
            or FORCED_TRANSITIONS.get(tuple(words[-2:]))
            or rng.choice("abcdef")
        )
    return " ".join(words)


def next_word_distributions(
    model: WordModel, words: list[str]
) -> dict[tuple[int, ...], np.ndarray]:
    """Map each context (oldest symbol first) to the probabilities of ``words``, followed by that of an unseen word."""
    symbols = {
        to_signed_long(xxh64_intdigest(word.encode())): symbol
        for symbol, word in enumerate(words)
    }
    distributions = {
        (): np.full(
            len(words) + 1, 1 / (model.train_tokens + model.distinct_tokens + 1)
        )
    }
    phrases = {0: ()}

    def get_or_create_node(
        context: tuple[int, ...], log_backoff: float = 0
    ) -> np.ndarray:
        if context not in distributions:
            distributions[context] = get_or_create_node(context[1:]) * 10**log_backoff
        return distributions[context]

    for row in (row for level in model.levels for row in records(level)):
        context, symbol = phrases[row["context"]], symbols[row["word"]]
        phrases[row["phrase"]] = (*context, symbol)
        if (log_backoff := row.get("log_backoff", 0)) is not None:
            get_or_create_node(context, log_backoff)[symbol] = row["probability"]
    return distributions


def expected_scores(training_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    """Evaluate every context of up to three words, then score each token using its longest retained suffix."""

    def get_transitions(text: str | None) -> list[tuple]:
        words = ["", *tokens(text)]
        return [
            (tuple(words[max(i - 3, 0) : i]), words[i]) for i in range(1, len(words))
        ]

    next_word_counts, nodes = defaultdict(Counter), {}
    for context, word in (
        pair for _, text in training_rows for pair in get_transitions(text)
    ):
        for start in range(len(context) + 1):
            next_word_counts[context[start:]][word] += 1
    denominator = next_word_counts[()].total() + len(next_word_counts[()]) + 1

    def predict(context: tuple, word: str) -> float:
        if not context:
            return (next_word_counts[()][word] + 1) / denominator
        probs, backoff = nodes.get(context, ({}, 1))
        return probs.get(word) or backoff * predict(context[1:], word)

    for context in sorted(next_word_counts, key=len)[1:]:
        counts = next_word_counts[context]
        total, prior = counts.total(), len(counts)
        parent_probs = {
            word: predict(context[1:], word) for word in counts if counts[word] >= 3
        }
        probs = {
            word: (counts[word] - 0.75 + 1.75 * prior * parent_probs[word])
            / (total + prior)
            for word in parent_probs
        }
        remaining_mass = 1 - sum(probs.values())
        backoff = remaining_mass / (1 - sum(parent_probs.values()))
        divergence = sum(
            probs[word] * math.log10(probs[word] / parent_probs[word]) for word in probs
        )
        if total * (divergence + remaining_mass * math.log10(backoff)) >= 1:
            nodes[context] = probs, backoff
    return [
        (
            doc_id,
            math.fsum(math.log10(predict(*pair)) for pair in get_transitions(text)),
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def model(spark) -> WordModel:
    rows = [(seed, sentence(seed)) for seed in range(1500)]
    n_tokens = sum(len(tokens(text)) for _, text in rows)
    return train_word_model(
        documents(spark, rows),
        TreeGrowthConfig(max_depth=4, min_gain=5e-4 * n_tokens),
        keep_levels=True,
    )


def test_retains_only_informative_contexts(model):
    words = WORDS
    distributions = next_word_distributions(model, WORDS)
    decoded = {
        tuple(words[symbol] for symbol in context): probs
        for context, probs in distributions.items()
    }
    suffixes = {context[start:] for context in FORCED_TRANSITIONS for start in range(4)}
    # The distribution after "b" is a mixture, so every two-word context ending in "b" diverges from it.
    assert set(decoded) == suffixes | {(prev_word, "b") for prev_word in "abcdef"}
    assert all(
        decoded[context][[words.index(word), END]].sum() > 0.99
        for context, word in FORCED_TRANSITIONS.items()
    )
    assert all(
        probs.sum() == pytest.approx(1) and probs.min() > 0
        for probs in decoded.values()
    )


def test_scores_each_token_using_longest_matching_context(spark, model):
    words = WORDS
    distributions = next_word_distributions(model, WORDS)
    rows = [
        *enumerate(
            [
                "e a",
                "f a",
                "b c",
                "",
                "A B unseen e a f a",
                *map(sentence, range(2000, 2020)),
            ]
        )
    ]
    expected = []
    for doc_id, text in rows:
        history, score = [END], 0.0
        for symbol in (
            words.index(token) if token in words else len(words)
            for token in tokens(text)
        ):
            context = next(
                tuple(history[i:])
                for i in range(len(history) + 1)
                if tuple(history[i:]) in distributions
            )
            score += math.log10(distributions[context][symbol])
            history = [*history[-4:], symbol]
        expected.append((doc_id, score))
    assert_same_rows(
        score_documents(documents(spark, rows), model).select("doc_id", "score"),
        expected,
    )


@pytest.mark.parametrize(
    "growth",
    [TreeGrowthConfig(), TreeGrowthConfig(sent_bytes=12_800, bucket_phrases=5000)],
)
def test_baseline_is_exact_regardless_of_frequent_word_set(spark, growth):
    training_rows = [*EDGE_CASE_ROWS, (30, f"{'w' * 100} " * 5)]
    rows = [*training_rows, (31, f"unseen {generate_text(50, 31).upper()}")]
    trained_model = train_word_model(
        documents(spark, training_rows), growth, keep_levels=True
    )
    scored_rows = to_sorted_tuples(
        score_documents(documents(spark, rows), trained_model)
    )
    assert_same_rows(
        [row[:-1] for row in scored_rows], expected_baseline(training_rows, rows)
    )
    assert all(-math.inf < row[-1] < 0 for row in scored_rows)
    assert_same_rows(
        [(row[0], row[-1]) for row in scored_rows], expected_scores(training_rows, rows)
    )
    words = sorted({token for _, text in training_rows for token in tokens(text)})
    assert all(
        probs.sum() == pytest.approx(1)
        for probs in next_word_distributions(trained_model, words).values()
    )


def test_learns_rare_context_regardless_of_corpus_size(spark):
    training_rows = [(1, "rare context decides")] * 3 + [(2, "filler " * 1000)] * 300
    rows = [(1, "rare context decides"), (2, "decides context rare")]
    scored_df = score_documents(
        documents(spark, rows), train_word_model(documents(spark, training_rows))
    )
    scores = dict(to_sorted_tuples(scored_df.select("doc_id", "score")))
    assert scores[1] > scores[2] + 10
    assert_same_rows(list(scores.items()), expected_scores(training_rows, rows))


def test_handles_empty_inputs(spark, model):
    assert score_documents(documents(spark, []), model).isEmpty()
    empty_model = train_word_model(documents(spark, []))
    assert to_sorted_tuples(
        score_documents(documents(spark, [(1, "two words")]), empty_model)
    ) == [(1, 3, 0, 0, 0, 0)]


def test_context_tree_outperforms_baseline_on_held_out_documents(spark, sample):
    rows = to_sorted_tuples(
        read_table(spark, sample, "documents").select("doc_id", "text")
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scored_rows = records(document_likelihoods(spark, sample))
    gains = {row["doc_id"]: row.pop("score") - row["base_score"] for row in scored_rows}
    assert {row["doc_id"] for row in scored_rows if row.pop("held_out")} == held_out_ids
    assert_same_rows(
        scored_rows,
        expected_baseline([row for row in rows if row[0] not in held_out_ids], rows),
    )
    assert np.mean([gains[doc_id] > 0 for doc_id in held_out_ids]) > 0.85
