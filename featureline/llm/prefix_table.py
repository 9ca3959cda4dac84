"""Byte-pair encoding (BPE) that uses a table of each prefix's last token instead of a merge queue.

A token sequence is the encoding of its text if and only if every adjacent pair, encoded in isolation, yields the
same two tokens. Each prefix of a text therefore has exactly one valid last token: the token ending at that position
that is compatible with the last token of the preceding prefix.
"""

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 18

# One stage in a piece's merge history: (first symbol, last symbol, rank of the next merge).
_Stage = tuple[str, str, float]


class PrefixTableEncoder:
    """BPE encoder equivalent to repeatedly merging the lowest-ranked pair, leftmost first on ties.

    `ids` and `ranks` are keyed by piece. Out-of-vocabulary characters fall back to the `byte_ids` of their UTF-8 bytes.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        ranks: Mapping[str, float],
        byte_ids: Sequence[int],
    ):
        self._ranks, self._byte_ids = ranks, byte_ids
        self._lengths = {token: len(piece) for piece, token in ids.items()}
        self._histories = {token: self._history(piece) for piece, token in ids.items()}
        self._automaton = ahocorasick.Automaton()
        for piece, token in ids.items():
            # Skip pieces that merging their own characters does not produce; they never appear in an encoding.
            if self._histories[token][-1][0] == piece:
                self._automaton.add_word(piece, (token, len(piece)))
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, text: str) -> list[int]:
        """Encode a text as token IDs by backtracking through its prefix table."""
        last_tokens, ids, pos = self._last_tokens(text), [], len(text) - 1
        while pos >= 0:
            token = last_tokens[pos]
            if token == _NO_TOKEN:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[pos].encode())
                )
                pos -= 1
            else:
                ids.append(token)
                pos -= self._lengths[token]
        return ids[::-1]

    def _last_tokens(self, text: str) -> list[int]:
        """Return the last token of the prefix ending at each character. Index -1 represents the empty prefix."""
        table = [_NO_TOKEN] * (len(text) + 1)
        is_compatible = self._compatible
        for end, (token, length) in self._automaton.iter(text):
            if table[end] == _NO_TOKEN:
                previous = table[end - length]
                if previous == _NO_TOKEN or is_compatible(previous, token):
                    table[end] = token
        return table

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both tokens' merge histories and return True if no merge across their boundary takes priority."""
        left_stages = iter(self._histories[left])
        right_stages = iter(self._histories[right])
        (_, left_symbol, left_rank), (right_symbol, _, right_rank) = next(
            left_stages
        ), next(right_stages)
        while True:
            boundary_rank = self._ranks.get(left_symbol + right_symbol, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                _, left_symbol, left_rank = next(left_stages)
            else:
                right_symbol, _, right_rank = next(right_stages)

    def _history(self, piece: str) -> list[_Stage]:
        symbols, stages = list(piece), []
        while True:
            ranks = [self._ranks.get(a + b, math.inf) for a, b in pairwise(symbols)]
            min_rank = min(ranks, default=math.inf)
            stages.append((symbols[0], symbols[-1], min_rank))
            if min_rank == math.inf:
                return stages
            pos = ranks.index(min_rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
