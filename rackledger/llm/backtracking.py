"""Byte-pair encoding (BPE) by left-to-right backtracking, without running merges over the whole text.

A sequence of pieces is the BPE encoding of its text if and only if each adjacent pair is the BPE encoding of its own
concatenation. The search therefore picks the longest piece compatible with the previous one and backtracks if there is
none. Only one valid sequence ends at any given position, so dead-end positions are never revisited.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_NO_MERGE_SCORE = float("-inf")
_PAIR_CACHE_SIZE = 2**18


def merge(text: str, scores: Mapping[str, float]) -> list[str]:
    """Repeatedly merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
    symbols = list(text)
    pair_scores = [
        scores.get(left + right, _NO_MERGE_SCORE) for left, right in pairwise(symbols)
    ]
    while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE_SCORE:
        i = pair_scores.index(best_score)
        symbols[i] += symbols.pop(i + 1)
        del pair_scores[i]
        if i:
            pair_scores[i - 1] = scores.get(
                symbols[i - 1] + symbols[i], _NO_MERGE_SCORE
            )
        if i < len(pair_scores):
            pair_scores[i] = scores.get(symbols[i] + symbols[i + 1], _NO_MERGE_SCORE)
    return symbols


def build_fallback_pieces(scores: Mapping[str, float]) -> dict[str, str]:
    """Map each multi-character piece reachable by BPE merges to its longest reachable proper prefix.

    A single character is always a valid piece.
    """
    reachable = {
        piece for piece in scores if len(piece) > 1 and len(merge(piece, scores)) == 1
    }
    return {
        piece: next(
            (
                piece[:end]
                for end in range(len(piece) - 1, 1, -1)
                if piece[:end] in reachable
            ),
            piece[0],
        )
        for piece in reachable
    }


class BacktrackingTokenizer:
    """A linear-time tokenizer that produces the same output as :func:`merge`."""

    def __init__(self, scores: Mapping[str, float], fallbacks: Mapping[str, str]):
        self._fallbacks = fallbacks
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: merge(left + right, scores) == [left, right]
        )
        # The automaton reports end offsets, so match against reversed text to get start offsets.
        self._automaton = ahocorasick.Automaton()
        for piece in fallbacks:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()

    def cut(self, text: str) -> list[str]:
        """Tokenize a non-empty string into pieces."""
        longest_matches = [None] * len(text)
        last_index = len(text) - 1
        # At each position, the longest match is reported first.
        for reverse_index, piece in self._automaton.iter(text[::-1]):
            if not longest_matches[last_index - reverse_index]:
                longest_matches[last_index - reverse_index] = piece
        dead_end_bitset = bytearray(len(text) // 8 + 1)
        is_valid_pair = self._fits
        get_fallback = self._fallbacks.get
        pieces = []
        start = 0
        piece = longest_matches[0] or text[0]
        while True:
            end = start + len(piece)
            if not dead_end_bitset[end >> 3] >> (end & 7) & 1 and (
                not pieces or is_valid_pair(pieces[-1], piece)
            ):
                pieces.append(piece)
                if end > last_index:
                    return pieces
                start = end
                piece = longest_matches[end] or text[end]
            elif fallback := get_fallback(piece):
                piece = fallback
            else:
                dead_end_bitset[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)
