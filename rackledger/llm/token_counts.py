"""Token counting for byte-level BPE vocabularies, with a fast path for pre-tokens that encode to a single token.

A string can be in the vocabulary without being reachable through the BPE merges. Each vocabulary entry is therefore
encoded on its own once, before the job, to verify that it yields a single token. Tasks count a verified pre-token
as 1 and run the merges only on the rest.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import filterfalse
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from rackledger.llm.expressions import null_to_empty

# The pre-tokenization regex used by byte-level tokenizers.
_PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NON_ASCII = re.compile(r"[^\x00-\x7f]")

# A vocabulary maps visible Latin-1 bytes to themselves and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

_MAX_CACHED_PRE_TOKENS = 400_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the strings verified to encode to a single token on their own."""

    definition: str
    whole_tokens: frozenset[str]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load and verify the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls.prove(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    @classmethod
    def prove(cls, definition: str) -> "Vocabulary":
        """Find the entries that encode to one token. Raise ValueError unless the tokenizer is plain byte-level BPE."""
        _require_byte_level_bpe(json.loads(definition))
        tokenizer = Tokenizer.from_str(definition)
        tokenize = tokenizer.model.tokenize
        verified = [
            entry
            for entry in tokenizer.get_vocab(with_added_tokens=False)
            if len(tokenize(entry)) == 1
        ]
        # An entry with a partial UTF-8 sequence decodes to lone surrogates, which never occur in input text.
        decoded = (
            entry.translate(_UNICODE_TO_BYTE)
            .encode("latin-1")
            .decode(errors="surrogateescape")
            for entry in verified
        )
        return cls(definition, frozenset(decoded))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the tokens the tokenizer produces for each ``text``, without adding BOS or EOS tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_shortcut`` (tokens counted without running merges).
    A special token inside a text counts as one token. No shuffle is required.

    All counts are 0 for null or empty text, and text is never truncated. Each input row produces one output row,
    including duplicates and rows with a null id, so empty input gives empty output. Other columns are ignored
    regardless of their names.
    """

    @arrow_udf("n_tokens bigint, n_shortcut bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(vocabulary)
        result_type = pa.struct([("n_tokens", pa.int64()), ("n_shortcut", pa.int64())])
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], result_type)

    text = null_to_empty("text")
    counts = docs.select(
        "doc_id",
        octet_length(text).cast("bigint").alias("n_bytes"),
        count_tokens_udf(text).alias("counts"),
    )
    return counts.select("doc_id", "n_bytes", "counts.*")


class _BpeLengthCache(dict):
    """A bounded cache of the token count of each pre-token after BPE merges."""

    def __init__(self, tokenizer: Tokenizer):
        self.merge = tokenizer.model.tokenize

    def __missing__(self, pre_token: str) -> int:
        length = len(
            self.merge(pre_token.encode().decode("latin-1").translate(_BYTE_TO_UNICODE))
        )
        if len(self) >= _MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_LENGTH:
            self[pre_token] = length
        return length


class _TokenCounter:
    """Per-task tokenizer state and caches for counting tokens."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self.special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self.is_whole = vocabulary.whole_tokens.__contains__
        self.merged_length = _BpeLengthCache(tokenizer).__getitem__
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.is_classed_alike = lru_cache(maxsize=2**16)(self._is_classed_alike)

    def count(self, text: str) -> tuple[int, int]:
        segments = self.special.split(text)
        fast_path_count, bpe_count = len(segments) - 1, 0
        for segment in segments:
            pre_tokens = self._cut(segment)
            unverified = list(filterfalse(self.is_whole, pre_tokens))
            fast_path_count += len(pre_tokens) - len(unverified)
            bpe_count += sum(map(self.merged_length, unverified))
        return fast_path_count + bpe_count, fast_path_count

    def _cut(self, text: str) -> list[str]:
        """Split text into pre-tokens, using the regex if it classifies every character as the tokenizer does.

        The regex is several times faster than the tokenizer, but may use a different Unicode version.
        """
        if all(map(self.is_classed_alike, set(_NON_ASCII.findall(text)))):
            return _PRE_TOKEN_PATTERN.findall(text, concurrent=False)
        return self._cut_by_tokenizer(text)

    def _cut_by_tokenizer(self, text: str) -> list[str]:
        return [
            text[start:end]
            for _, (start, end) in self.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _is_classed_alike(self, character: str) -> bool:
        probe = character.join("a0!\t.")
        return _PRE_TOKEN_PATTERN.findall(probe) == self._cut_by_tokenizer(probe)


def _require_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE tokenizers that leave the text as it is can be counted"
        )
