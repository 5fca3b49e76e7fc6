import json
import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rackledger.llm.queries import token_counts
from rackledger.llm.token_counts import Vocabulary, count_tokens
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.corpus_builder import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json")


def expected_counts(vocabulary: Vocabulary, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


def test_counts_match_tokenizer_on_edge_case_and_random_texts(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        *"a'sdt1.é  \n\t\x1c\x85 ᠎​中🙂",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|endoftext|",
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    for _ in range(3000):
        texts.append(
            "".join(
                chr(code_point) + rng.choice(fragments)
                for code_point in rng.sample(code_points, 5)
            )
        )
    rows = [*EDGE_CASE_ROWS, *enumerate([*texts, "ab" * 100_000, " " * 50_000])]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert_same_rows(counts_df.drop("n_shortcut"), expected_counts(vocabulary, rows))


def test_fast_path_excludes_tokens_unreachable_by_merges(spark, vocabulary):
    definition = json.loads(vocabulary.definition) | {"added_tokens": []}
    definition["model"] |= {
        "vocab": {
            token: token_id
            for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
        },
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    custom_vocabulary = Vocabulary.prove(json.dumps(definition))
    assert custom_vocabulary.whole_tokens == {"a", "b", "c", "ab", "bc"}
    assert to_sorted_tuples(
        count_tokens(documents(spark, [(1, "abc"), (2, "ab")]), custom_vocabulary)
    ) == [(1, 3, 2, 0), (2, 2, 1, 1)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_empty_input_returns_no_counts(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_counts_match_tokenizer_on_sample_data(spark, sample, vocabulary):
    rows = to_sorted_tuples(
        pq.read_table(
            f"{sample}/documents.parquet", columns=["doc_id", "text"]
        ).to_pylist()
    )
    expected = [
        (*counts, counts[2] > 1024) for counts in expected_counts(vocabulary, rows)
    ]
    assert_same_rows(token_counts(spark, sample).drop("n_shortcut"), expected)
