"""The prefix encoder's dynamic program, vectorized over short pieces at one byte per step."""

import numpy as np
import pyarrow as pa

from isotherm.llm.arrays import SortedHashMap, sizes_to_offsets, flat_bytes
from isotherm.llm.prefix_encoder import PrefixEncoder

# A step costs about the same for one piece as for hundreds, so longer pieces are encoded one by one.
SHORT_PIECE_BYTES = 24


class SuffixAutomaton:
    """An Aho-Corasick token trie, linking each state to that of its longest proper suffix.

    To list the tokens ending at a state, start at ``longest[state]`` and repeatedly follow
    ``shorter[token]``. Every single byte must be a token.
    """

    def __init__(self, tokens: dict[int, bytes]):
        ids, (data, offsets) = np.array(list(tokens)), flat_bytes(
            pa.array(tokens.values())
        )
        lengths = np.diff(offsets)
        states = np.zeros(len(ids), np.int64)
        levels, num_states = [], 1
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            edges, inverse = np.unique_inverse(
                states[active] << 8 | data[offsets[active] + depth]
            )
            states[active] = num_states + inverse
            levels.append((edges, num_states + np.arange(len(edges))))
            num_states += len(edges)

        self._edges = SortedHashMap(*map(np.concatenate, zip(*levels, strict=True)))
        self._links = np.zeros(num_states, np.int64)
        self.longest = np.full(num_states, -1)
        self.longest[states] = ids
        for edges, level in levels[1:]:
            self._links[level] = self.advance(self._links[edges >> 8], edges & 0xFF)
            non_terminal = level[self.longest[level] < 0]
            self.longest[non_terminal] = self.longest[self._links[non_terminal]]
        self.shorter = np.full(ids.max() + 1, -1)
        self.shorter[ids] = self.longest[self._links[states]]

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the next state for each state and byte, following suffix links on a mismatch."""
        next_states = self._edges.get(states << 8 | next_bytes, 0)
        unmatched = np.flatnonzero(next_states == 0)
        if len(unmatched):
            next_states[unmatched] = self.advance(
                self._links[states[unmatched]], next_bytes[unmatched]
            )
        return next_states


class LockstepEncoder:
    """A vectorized encoder that produces the same token ids as the ``PrefixEncoder`` it wraps."""

    def __init__(self, encoder: PrefixEncoder):
        self._single = encoder
        self._automaton = SuffixAutomaton(
            {token: encoder.content[token] for token in encoder.origin}
        )
        table = np.zeros((len(self._automaton.shorter), 4), np.int64)
        rows = [
            (len(encoder.content[token]), *origin)
            for token, origin in encoder.origin.items()
        ]
        table[list(encoder.origin)] = rows
        self._length, self._born, self._head, self._tail = table.T.copy()
        left, right = np.array(list(encoder.rank), np.int64).reshape(-1, 2).T
        self._rank = SortedHashMap(
            left << 32 | right, np.fromiter(encoder.rank.values(), np.int64)
        )

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and each piece's offsets into them."""
        data, offsets = flat_bytes(pieces)
        last_tokens = self._last_tokens(data, offsets)
        is_token_end = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:] - 1
        while (active := ends >= starts).any():
            starts, ends = starts[active], ends[active]
            is_token_end[ends] = True
            ends -= self._length[last_tokens[ends]]
        return last_tokens[is_token_end], sizes_to_offsets(is_token_end)[offsets]

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        last_tokens = np.empty(len(data), np.int64)
        lengths = np.diff(offsets)
        for piece in np.flatnonzero(lengths > SHORT_PIECE_BYTES):
            span = slice(offsets[piece], offsets[piece + 1])
            last_tokens[span] = self._single.last_tokens(data[span].tobytes())

        is_short = lengths <= SHORT_PIECE_BYTES
        positions = offsets[:-1][is_short]
        stops = offsets[1:][is_short]
        states = np.zeros(len(positions), np.int64)
        bytes_consumed = 0
        while (active := positions < stops).any():
            positions = positions[active]
            stops = stops[active]
            states = self._automaton.advance(states[active], data[positions])
            ends = positions
            tokens = self._automaton.longest[states]
            while len(ends):
                last_tokens[ends] = tokens
                with_predecessor = np.flatnonzero(
                    self._length[tokens] <= bytes_consumed
                )
                ends = ends[with_predecessor]
                tokens = tokens[with_predecessor]
                incompatible = self._incompatible(
                    last_tokens[ends - self._length[tokens]], tokens
                )
                ends = ends[incompatible]
                tokens = self._automaton.shorter[tokens[incompatible]]
            positions = positions + 1
            bytes_consumed = bytes_consumed + 1
        return last_tokens

    def _incompatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs that ``PrefixEncoder.compatible`` would reject."""
        is_incompatible, pairs, rank_limit = (
            np.zeros(len(left), bool),
            np.arange(len(left)),
            self._single.never,
        )
        while len(pairs):
            is_incompatible[pairs] = would_merge = (
                self._rank.get(left << 32 | right, self._single.never) < rank_limit
            )
            left_rank = self._born[left]
            right_rank = self._born[right]
            unmerge_left = left_rank > right_rank
            active = np.flatnonzero(~would_merge & (unmerge_left | (right_rank >= 0)))
            rank_limit = np.maximum(left_rank, right_rank + 1)[active]
            pairs, left, right, unmerge_left = (
                array[active] for array in (pairs, left, right, unmerge_left)
            )
            left = np.where(unmerge_left, self._tail[left], left)
            right = np.where(unmerge_left, right, self._head[right])
        return np.flatnonzero(is_incompatible)
