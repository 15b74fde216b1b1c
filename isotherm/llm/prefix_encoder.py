"""Linear-time byte-pair encoding using dynamic programming over the prefixes of a pre-token.

A token sequence is the BPE encoding of its bytes if and only if BPE leaves every adjacent pair
unchanged (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Among the tokens that
end a prefix, exactly one is therefore compatible with the last token of the preceding bytes.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 15


class PrefixEncoder:
    """Finds the last token of every prefix, given the token IDs and the merges in priority order.

    ``origin`` maps each token that BPE can produce to its merge rank and its left and right
    tokens. Single-byte tokens need no merge and map to ``(-1, -1, -1)``.
    """

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self.never = len(merges)
        self.content = {token: token_bytes for token_bytes, token in ids.items()}
        self.rank = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self.origin = {ids[bytes([byte])]: (-1, -1, -1) for byte in range(256)}
        for (left, right), rank in self.rank.items():
            if (
                left in self.origin
                and right in self.origin
                and self._apart(left, right, rank)
            ):
                self.origin[ids[self.content[left] + self.content[right]]] = (
                    rank,
                    left,
                    right,
                )

        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self.compatible)
        # The Aho-Corasick automaton yields all tokens ending at each byte, longest first.
        self._suffixes = ahocorasick.Automaton()
        for token in self.origin:
            token_bytes = self.content[token]
            self._suffixes.add_word(
                token_bytes.decode("latin-1"), (token, len(token_bytes))
            )
        self._suffixes.make_automaton()

    def last_tokens(self, pretoken: bytes) -> list[int]:
        """Return the last token in the encoding of the prefix ending at each byte.

        A token's length serves as the back-pointer to the previous token.
        """
        last_tokens = [None] * len(pretoken)
        is_compatible = self._compatible
        for end, (token, length) in self._suffixes.iter(pretoken.decode("latin-1")):
            if last_tokens[end] is None and (
                length > end or is_compatible(last_tokens[end - length], token)
            ):
                last_tokens[end] = token
        return last_tokens

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the two tokens' concatenated bytes yields the same pair."""
        return self._apart(left, right, self.never)

    def _apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no cross-boundary merge takes priority, undoing merges in reverse order."""
        while self.rank.get((left, right), self.never) >= rank_limit:
            left_rank, _, left_tail = self.origin[left]
            right_rank, right_head, _ = self.origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False
