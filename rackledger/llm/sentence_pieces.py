"""Encode text to SentencePiece BPE token ids and decode it back, matching the SentencePiece library exactly.

Text can be split safely between any two bytes that are never adjacent within a piece, which gives roughly word-sized
segments. Each task splits its texts in batches, encodes each distinct segment by backtracking, and keeps the results
in a bounded cache. There is no shuffle, and only the model is broadcast.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, make_valid_utf8, replace, when
from pyspark.sql.types import StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rackledger.llm.backtracking import BacktrackingTokenizer, build_fallback_pieces
from rackledger.llm.batches import slice_batches, slice_text_batches
from rackledger.llm.expressions import null_to_empty

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
_PIECE_TYPE = ModelProto.SentencePiece

# These bytes never occur in UTF-8, so the decoder uses them as sentinels for a control piece and a non-prefix space.
_CONTROL, _FIRM_SPACE = b"\xff", b"\xfe"
_ESCAPED_BYTE_TRANSLATIONS = {
    0xDC00 + byte: _REPLACEMENT for byte in range(0x80, 0xFE)
} | {0xDCFE: " ", 0xDCFF: None}

_SEGMENT_CACHE_SIZE = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 32


@dataclass(frozen=True)
class PieceModel:
    """A model's piece ``scores`` and ``ids``, its 256 byte fallback ids, and each id's decoded bytes (``surfaces``)."""

    scores: dict[str, float]
    fallbacks: dict[str, str]
    ids: dict[str, int]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]
    prefix: str

    @classmethod
    def load(cls, filename: str, model_dir: str | None = None) -> "PieceModel":
        """Load ``filename`` from ``model_dir``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls.parse(
            Path(model_dir or os.environ["TOKENIZER_DIR"], filename).read_bytes()
        )

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a byte-fallback BPE model. Reject models that normalize text or have user-defined or unused pieces."""
        model = ModelProto.FromString(content)
        _validate_bpe_model(model)
        indexed_pieces = list(enumerate(model.pieces))
        ids = {
            entry.piece.replace(_SPACE_MARK, " "): piece_id
            for piece_id, entry in indexed_pieces
            if entry.type == _PIECE_TYPE.NORMAL
        }
        byte_ids = {
            _parse_byte_piece(entry): piece_id
            for piece_id, entry in indexed_pieces
            if entry.type == _PIECE_TYPE.BYTE
        }
        scores = {
            piece: model.pieces[piece_id].score for piece, piece_id in ids.items()
        }
        surfaces = [
            _get_surface_bytes(entry, model.trainer_spec.unk_surface)
            for entry in model.pieces
        ]
        prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        return cls(
            scores,
            build_fallback_pieces(scores),
            ids,
            byte_ids,
            model.trainer_spec.unk_id,
            surfaces,
            prefix,
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, read_back: bool = False
) -> DataFrame:
    """Return each ``doc_id`` with the token ``ids`` of its full ``text``, without BOS or EOS tokens.

    ``read_back`` adds the decoded ``text``, avoiding the second Python worker that :func:`decode_pieces` would need.

    Null or empty text produces no ids, and text is never truncated. Out-of-vocabulary characters fall back to byte ids,
    and control strings such as ``</s>`` are encoded as plain text. There is one output row per input row, including
    duplicate and null-id rows, so empty input gives empty output. Other columns are ignored regardless of name.
    """
    tables = model.scores, model.fallbacks, model.ids, model.byte_ids
    model_broadcast = docs.sparkSession.sparkContext.broadcast({"tables": tables})
    decoder = _Decoder(model.surfaces, model.unknown_id, model.prefix)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker reuses its copy of the broadcast value across tasks, so the segment cache stored in it is reused too.
        worker_state = model_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(*worker_state["tables"])
        for batch in slice_text_batches(batches):
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": worker_state["encoder"].encode(batch["text"]),
                }
            )
            yield (
                encoded.append_column("text", decoder.decode(encoded["ids"]))
                if read_back
                else encoded
            )

    text = replace(make_valid_utf8(null_to_empty("text")), lit(_SPACE_MARK), lit(" "))
    prefixed = when(null_to_empty("text") == "", "").otherwise(
        concat(lit(model.prefix), text)
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
        + ", text string" * read_back
    )
    return docs.select("doc_id", prefixed.alias("text")).mapInArrow(
        encode_batches, schema
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, overwriting any existing one. Other columns pass through.

    Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD. A null or empty list decodes to an empty
    string. Null and out-of-range ids are treated as the unknown piece. There is one output row per input row.
    """
    df = encoded.drop("text")
    decoder = _Decoder(model.surfaces, model.unknown_id, model.prefix)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, lambda input_batch: pc.list_value_length(input_batch["ids"])
        ):
            yield batch.drop_columns("ids").append_column(
                "text", decoder.decode(batch["ids"])
            )

    return df.mapInArrow(
        decode_batches, StructType(list(df.drop("ids").schema)).add("text", "string")
    )


class _Encoder(dict):
    """Encodes batches of texts. The dict caches each segment's token ids, packed as 32-bit integers."""

    def __init__(self, scores: dict, fallbacks: dict, ids: dict, byte_ids: dict):
        self.cut = BacktrackingTokenizer(scores, fallbacks).cut
        self.packed = {
            piece: np.int32(piece_id).tobytes() for piece, piece_id in ids.items()
        }
        self.byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        self.separable = np.ones((256, 256), bool)
        self.separable[:, 0x80:0xC0] = False
        for left, right in {pair for piece in ids for pair in pairwise(piece.encode())}:
            self.separable[left, right] = False

    def __missing__(self, segment: str) -> bytes:
        ids = b"".join(
            [
                self.packed.get(piece) or self._as_bytes(piece)
                for piece in self.cut(segment)
            ]
        )
        if len(self) >= _SEGMENT_CACHE_SIZE:
            # Frequent segments tend to be cached first, so evict the newer half.
            for _ in range(_SEGMENT_CACHE_SIZE // 2):
                self.popitem()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self[segment] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = segments.dictionary_encode()
        ids_per_segment = pa.array(
            map(self.__getitem__, dict_encoded.dictionary.to_numpy(False)),
            pa.large_binary(),
        )
        packed_ids, id_offsets = _get_bytes_and_offsets(
            ids_per_segment.take(dict_encoded.indices)
        )
        list_offsets = id_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), packed_ids.view(np.int32)
        )

    def _as_bytes(self, character: str) -> bytes:
        return self.byte_ids[list(character.encode())].tobytes()


class _Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, surfaces: list[bytes], unknown_id: int, prefix: str):
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.unknown_id = unknown_id
        self.prefix = prefix.encode()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        )
        data, offsets = _get_bytes_and_offsets(self.surfaces.take(valid_ids))
        end_offsets = offsets[
            np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                self._read(data[start:end].tobytes())
                for start, end in pairwise([0, *end_offsets])
            ],
            pa.string(),
        )

    def _read(self, raw_bytes: bytes) -> str:
        raw_bytes = raw_bytes.lstrip(_CONTROL).removeprefix(self.prefix)
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return raw_bytes.decode(errors="surrogateescape").translate(
                _ESCAPED_BYTE_TRANSLATIONS
            )


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _get_surface_bytes(entry: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    if entry.type == _PIECE_TYPE.NORMAL:
        return entry.piece.replace(_SPACE_MARK, " ").encode()
    if entry.type == _PIECE_TYPE.CONTROL:
        return _CONTROL
    surface = (
        unk_surface.encode()
        if entry.type == _PIECE_TYPE.UNKNOWN
        else bytes([_parse_byte_piece(entry)])
    )
    return (
        _REPLACEMENT.encode()
        if surface in (_CONTROL, _FIRM_SPACE)
        else surface.replace(b" ", _FIRM_SPACE)
    )


def _parse_byte_piece(entry: ModelProto.SentencePiece) -> int:
    return int(entry.piece.strip("<>"), 16)


def _validate_bpe_model(model: ModelProto) -> None:
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    violations = [
        trainer_spec.model_type != TrainerSpec.BPE,
        not trainer_spec.byte_fallback,
        trainer_spec.treat_whitespace_as_suffix,
        normalizer_spec.precompiled_charsmap,
        normalizer_spec.remove_extra_whitespaces,
        not normalizer_spec.escape_whitespaces,
        model.denormalizer_spec.precompiled_charsmap,
        *(
            entry.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for entry in model.pieces
        ),
    ]
    if any(violations):
        raise ValueError(
            "only BPE models with byte fallback that leave the text as it is are supported"
        )
