import hashlib
import os
import random
import tracemalloc
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from rackledger.llm.backtracking import (
    BacktrackingTokenizer,
    build_fallback_pieces,
    merge,
)
from rackledger.llm.queries import PIECE_MODEL, piece_round_trip
from rackledger.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.corpus_builder import EDGE_CASE_ROWS, documents

EDGE_CASE_TEXTS = [
    *(
        " " * width + suffix
        for width in range(1, 70)
        for suffix in ("", "the", "\n", "1")
    ),
    "<s>control</s> strings <unk> and <0x41> are text",
    "a literal ▁mark ▁▁ and \N{REPLACEMENT CHARACTER}\N{BYTE ORDER MARK}",
    "日本語のテキスト 𠜎 𝔘𝔫𝔦 🙂🙂 é \U0010ffff",
    "x = f();\r\n\r\r\r\t\t}\r\n",
    "a" * 50_001,
    " " * 50_001,
    "=-" * 999 + "=" * 333,
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    )


@settings(max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=8
    ),
    st.text("aaabbc", min_size=1, max_size=40),
)
def test_backtracking_matches_bpe_merge_with_arbitrary_and_tied_scores(scores, text):
    scores = {"ab": 2, **scores}
    assert BacktrackingTokenizer(scores, build_fallback_pieces(scores)).cut(
        text
    ) == merge(text, scores)


def test_unsplittable_text_uses_bounded_memory_per_character(model):
    tokenize = BacktrackingTokenizer(model.scores, model.fallbacks).cut
    text = "a" * 100_000
    tracemalloc.start()
    pieces = tokenize(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert "".join(pieces) == text and peak_bytes < 20 * len(text)


def test_encode_and_decode_match_sentencepiece_on_edge_case_and_random_texts(
    spark, model, library
):
    rng, pieces = random.Random(1), list(model.ids)
    random_texts = ["".join(rng.choices(pieces, k=200)) for _ in range(300)]
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS + random_texts, 100)]
    encoded_df = encode_pieces(documents(spark, rows), model)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        decode_pieces(encoded_df, model),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected],
    )
    assert "Exchange" not in get_executed_plan(decode_pieces(encoded_df, model))


def test_decode_matches_sentencepiece_on_random_ids(spark, model, library):
    rng = random.Random(2)
    byte_ids = [
        model.byte_ids[byte]
        for byte in b" A\xc3\xa9\xe2\x96\x81\xed\xa0\xf0\x9f\xc0\xfe\xff"
    ]
    candidate_ids = [
        0,
        1,
        2,
        *byte_ids,
        *(model.ids[piece] for piece in (" ", "  ", " the", "ing")),
    ]
    rows = [
        (doc_id, rng.choices(candidate_ids, k=rng.randint(1, 8)))
        for doc_id in range(5000)
    ]
    encoded_df = documents(spark, rows, "doc_id bigint, ids array<int>")
    decoded_df = decode_pieces(encoded_df, model)
    assert decoded_df.columns == [*encoded_df.drop("ids").columns, "text"]
    assert_same_rows(
        decoded_df.select("doc_id", "text"),
        [(doc_id, library.decode(ids)) for doc_id, ids in rows],
    )


def test_null_and_out_of_range_ids_decode_as_unknown(spark, model, library):
    rows = [(1, None, "old"), (2, [], "old"), (3, [None, -1, 10**6], "old")]
    decoded_df = decode_pieces(
        documents(spark, rows, "doc_id bigint, ids array<int>, text string"), model
    )
    assert_same_rows(
        decoded_df.select("doc_id", "text"),
        [(1, ""), (2, ""), (3, library.decode([0, 0, 0]))],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_input_without_text(spark, model, rows):
    decoded_df = decode_pieces(encode_pieces(documents(spark, rows), model), model)
    assert_same_rows(decoded_df, [(doc_id, "") for doc_id, _ in rows])


def test_rejects_model_that_normalizes_text(library):
    model_proto = ModelProto.FromString(library.serialized_model_proto())
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="leave the text as it is"):
        PieceModel.parse(model_proto.SerializeToString())


def test_round_trip_digests_match_sentencepiece_on_sample_data(spark, sample, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    encoded = [(doc["doc_id"], library.encode(doc["text"] or "")) for doc in docs]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert_same_rows(piece_round_trip(spark, sample), expected)
