"""Marginalise over all segmentations of words into vocabulary pieces using the forward-backward algorithm."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fxmill.llm import batches as B

# Longer words (e.g. in scripts without spaces) are split at boundaries that no piece crosses. The likelihood of the
# word is the product of the likelihoods of its parts.
_LONG_WORD = 64
# Limit the input per lattice, since building and traversing one uses over 100 bytes per character.
_LATTICE_BYTES = 1 << 17
_CODE_POINT_BITS = 21
_UNKNOWN_PIECE = 0


class Lattice(NamedTuple):
    """A lattice over concatenated words. ``edges[n][i]`` is the piece of length ``n + 1`` starting at ``i``, or -1."""

    edges: list[np.ndarray]
    lengths: np.ndarray
    owners: np.ndarray

    def sweep(self, weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """Compute each character's forward (prefix) or backward (suffix) log probability over all segmentations."""
        order = np.argsort(-self.lengths, kind="stable")
        lengths = self.lengths[order]
        offsets = B.lengths_to_offsets(self.lengths)
        starts, step = (
            (offsets[1:][order] - 1, -1) if backward else (offsets[:-1][order], 1)
        )
        log_probs = np.empty((offsets[-1], weights.shape[1]))
        for depth in range(lengths.max(initial=0)):
            indices = starts[: np.count_nonzero(lengths > depth)] + step * depth
            total = None
            for offset, edges in enumerate(self.edges[: depth + 1]):
                pieces = edges[indices if backward else indices - offset]
                valid = np.flatnonzero(pieces >= 0)
                term = weights[pieces[valid]] + (
                    log_probs[indices[valid] - step * (offset + 1)]
                    if offset < depth
                    else 0
                )
                if total is None:
                    total = term
                else:
                    total[valid] = np.logaddexp(total[valid], term)
            log_probs[indices] = total
        return log_probs

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        return self.sweep(weights)[B.lengths_to_offsets(self.lengths)[1:] - 1]

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under one language's ``weights``, scaled by ``word_counts``."""
        forward, backward = (
            self.sweep(weights[:, None], reverse)[:, 0] for reverse in (False, True)
        )
        word_ids = B.parent_indices(self.lengths)
        positions = B.element_positions(self.lengths)
        word_logp = backward[positions == 0]
        prefix_logp = np.where(positions > 0, np.roll(forward, 1), 0)
        suffix_logp = np.where(
            positions < self.lengths[word_ids] - 1, np.roll(backward, -1), 0
        )
        counts = np.zeros(len(weights))
        for offset, edges in enumerate(self.edges):
            starts = np.flatnonzero(edges >= 0)
            posterior = np.exp(
                prefix_logp[starts]
                + weights[edges[starts]]
                + suffix_logp[starts + offset]
                - word_logp[word_ids[starts]]
            )
            counts += np.bincount(
                edges[starts], posterior * word_counts[word_ids[starts]], len(weights)
            )
        return counts


class PieceTrie(NamedTuple):
    """A trie of pieces. ``steps[n]`` is the transition to node ``n + 1``: a packed parent node id and code point."""

    steps: pd.Index
    piece_at: np.ndarray
    size: int

    @classmethod
    def of(cls, vocabulary: Sequence[str]) -> "PieceTrie":
        """Build a trie from ``vocabulary``. Piece ids start at 1; 0 is reserved for out-of-vocabulary characters."""
        transitions, piece_by_node = {}, {}
        for piece_id, piece in enumerate(vocabulary, 1):
            node = 0
            for character in piece:
                node = transitions.setdefault(
                    node << _CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            piece_by_node[node] = piece_id
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[list(piece_by_node)] = list(piece_by_node.values())
        return cls(
            pd.Index(list(transitions), dtype=np.int64), piece_at, len(vocabulary) + 1
        )

    def lattices(self, strings: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Yield ``(slice, lattice)`` for small chunks of ``strings``, so only one lattice needs to be in memory."""
        for chunk in B.bounded_slices(
            pc.binary_length(strings).to_numpy(), _LATTICE_BYTES, len(strings)
        ):
            yield chunk, self.lattice(strings[chunk])

    def lattice(self, strings: pa.Array) -> Lattice:
        """Build a lattice over the letters in ``strings``. Its ``owners`` maps each word to its input string index."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(strings.cast(pa.string())), r"[^\pL\pM]+", " "
        )
        normalized = pc.ascii_rtrim(
            pc.binary_join_element_wise(" ", pc.ascii_ltrim(normalized, " "), ""), " "
        )
        sizes = pc.utf8_length(normalized).to_numpy()
        code_points = B.code_points(B.get_data_buffer(normalized))
        word_sizes = np.repeat(sizes, sizes)
        positions = B.element_positions(sizes)
        remaining_chars = word_sizes - positions
        match_ends = np.arange(len(code_points))

        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        edges = []
        while len(starts):
            nodes = (
                self.steps.get_indexer(
                    nodes << _CODE_POINT_BITS | code_points[starts + len(edges)]
                )
                + 1
            )
            edges.append(np.full(len(code_points), -1, np.int32))
            edges[-1][starts] = (
                self.piece_at[nodes]
                if len(edges) > 1
                else self.piece_at[nodes].clip(_UNKNOWN_PIECE)
            )
            match_starts = starts[self.piece_at[nodes] >= 0]
            match_ends[match_starts] = match_starts + len(edges) - 1
            can_extend = (nodes > 0) & (remaining_chars[starts] > len(edges))
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        can_split_after = np.maximum.accumulate(match_ends) == np.arange(
            len(code_points)
        )
        is_word_start = (positions == 0) | (
            np.roll(can_split_after, 1) & (word_sizes > _LONG_WORD)
        )
        return Lattice(
            edges, B.run_lengths(is_word_start), B.parent_indices(sizes)[is_word_start]
        )
