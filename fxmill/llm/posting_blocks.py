"""Posting lists split into blocks of similar documents with summary vectors (based on Seismic, Bruch et al., 2024).

Each document is a vector of term impacts, and a block's summary is the element-wise maximum of its documents. The
dot product of a summary and a query is an upper bound on the block's scores, so low-scoring blocks can be pruned.

A shard's long lists are ranked by descending length. A document is retrieved through its query term with the
largest rank, so a list's summaries only need the dimensions up to its own rank. No other dimensions are dropped and
impacts are rounded up, which keeps the search exact. Short lists have no summaries and are always scanned.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from fxmill.llm import batches as B

BLOCK_DOCUMENTS = 32
BLOCKS_PER_CLUSTER = 3
# Limits the number of summary dimensions. Any additional lists are treated as short lists.
MAX_RANKED_LISTS = 4096
# Quantisation step for the impacts in a summary. Impacts are always less than one million.
IMPACT_STEP = 62_500

BLOCKS_TYPE = pa.struct(
    {"rank": pa.int32(), "sizes": pa.binary(), "summaries": pa.binary()}
)
_SKETCH_DIMENSIONS = 32
_SKETCH_ROWS = 512


def build_posting_blocks(
    lengths: np.ndarray, places: np.ndarray, impacts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split concatenated posting lists into blocks. Return the posting permutation and each list's block metadata."""
    order = np.arange(len(places))
    offsets = B.lengths_to_offsets(lengths)
    long_lists = np.flatnonzero(lengths > BLOCK_DOCUMENTS)
    long_lists = long_lists[np.argsort(-lengths[long_lists], kind="stable")][
        :MAX_RANKED_LISTS
    ]
    spans = [slice(offsets[term], offsets[term + 1]) for term in long_lists]
    vectors = np.zeros((int(places.max()) + 1, len(long_lists)), np.uint8)
    for rank, span in enumerate(spans):
        vectors[places[span], rank] = -(-impacts[span] // IMPACT_STEP)

    rng = np.random.default_rng(0)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    directions, norms = _sketch(vectors, rng)
    for rank, span in enumerate(spans):
        cluster_order, sizes = _cluster(
            directions[places[span]], norms[places[span]], rng
        )
        order[span] = span.start + cluster_order
        # Pad partial blocks with their last document so that all blocks can be reduced in one vectorised operation.
        slots = B.lengths_to_offsets(sizes)[:-1, None] + np.minimum(
            np.arange(BLOCK_DOCUMENTS), sizes[:, None] - 1
        )
        summaries = vectors[places[order[span]][slots], : rank + 1].max(axis=1)
        blocks.append(
            (
                rank,
                sizes.astype(np.uint8).tobytes(),
                compressor.compress(summaries.tobytes()),
            )
        )

    ranks = np.full(len(lengths), -1)
    ranks[long_lists] = np.arange(len(long_lists))
    return order, pa.array(blocks, BLOCKS_TYPE).take(pa.array(ranks, mask=ranks < 0))


class BlockedPostingLists:
    """A searchable subset of one shard's posting lists. ``scored`` counts the documents scored so far."""

    def __init__(
        self,
        lengths: np.ndarray,
        places: np.ndarray,
        impacts: np.ndarray,
        blocks: pa.StructArray,
    ):
        self.scored = 0
        self._offsets = B.lengths_to_offsets(lengths)
        self._places = places
        self._highest = np.maximum.reduceat(impacts, self._offsets[:-1])
        self._ranks = ranks = pc.struct_field(blocks, "rank").fill_null(-1).to_numpy()
        doc_order = np.argsort(places, kind="stable")
        self._term_counts = np.bincount(places)
        self._first_terms = B.lengths_to_offsets(self._term_counts)
        self._terms = B.parent_indices(lengths)[doc_order]
        self._impacts = impacts[doc_order]

        @cache
        def unpack(term: int) -> tuple[np.ndarray, np.ndarray]:
            sizes, summaries = (
                blocks[term][name].as_py() for name in ("sizes", "summaries")
            )
            summaries = np.frombuffer(zstandard.decompress(summaries), np.uint8)
            return np.frombuffer(sizes, np.uint8), summaries.reshape(
                -1, ranks[term] + 1
            )

        self._unpack = unpack

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, other_scores: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Return ``(score, doc_index)`` for the documents in a query's top ``k``, breaking ties by lowest index.

        ``terms`` are posting list indices. ``other_scores`` come from other shards and raise the pruning threshold.
        """
        query = np.zeros(len(self._ranks), np.int64)
        query[terms] = weights
        scores = np.full(len(self._term_counts), -1)
        top_scores = np.sort([1] * k + other_scores)[-k:]

        def score_candidates(places: np.ndarray) -> None:
            nonlocal top_scores
            if len(places := places[scores[places] < 0]):
                scores[places] = self._scores(places, query)
                top_scores = np.sort(np.concatenate([top_scores, scores[places]]))[-k:]

        ranks = self._ranks[terms]
        if (ranks < 0).any():
            score_candidates(
                np.unique(
                    np.concatenate([self._list(term) for term in terms[ranks < 0]])
                )
            )
        ranked_terms = terms[ranks >= 0][np.argsort(ranks[ranks >= 0])]
        while (
            len(ranked_terms)
            and self._highest[ranked_terms] @ query[ranked_terms] >= top_scores[0]
        ):
            sizes, summaries = self._unpack(int(ranked_terms[-1]))
            upper_bounds = (
                summaries[:, self._ranks[ranked_terms]]
                @ query[ranked_terms]
                * IMPACT_STEP
            )
            score_candidates(
                self._list(ranked_terms[-1])[
                    np.repeat(upper_bounds >= top_scores[0], sizes)
                ]
            )
            ranked_terms = ranked_terms[:-1]

        hits = np.flatnonzero(scores >= top_scores[0])
        hits = hits[np.argsort(-scores[hits], kind="stable")[:k]]
        return zip(scores[hits].tolist(), hits.tolist())

    def _list(self, term: int) -> np.ndarray:
        return self._places[self._offsets[term] : self._offsets[term + 1]]

    def _scores(self, places: np.ndarray, query: np.ndarray) -> np.ndarray:
        self.scored += len(places)
        counts = self._term_counts[places]
        entries = B.concat_ranges(self._first_terms[places], counts)
        return np.add.reduceat(
            query[self._terms[entries]] * self._impacts[entries],
            B.lengths_to_offsets(counts)[:-1],
        )


def _sketch(
    vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and norms after a random projection, which approximately preserves cosine similarity."""
    projection = rng.standard_normal((vectors.shape[1], _SKETCH_DIMENSIONS), np.float32)
    sketches = np.vstack(
        [
            vectors[i : i + _SKETCH_ROWS] @ projection
            for i in range(0, len(vectors), _SKETCH_ROWS)
        ]
    )
    norms = np.linalg.norm(sketches, axis=1)
    return sketches / np.maximum(norms, 1e-9)[:, None], norms


def _cluster(
    directions: np.ndarray, norms: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a list's documents to the nearest randomly sampled centroid, then split the clusters into blocks."""
    centroids = rng.choice(
        len(norms),
        -(-len(norms) // (BLOCK_DOCUMENTS * BLOCKS_PER_CLUSTER)),
        replace=False,
    )
    clusters = (directions @ directions[centroids].T).argmax(axis=1)
    is_block_start = B.element_positions(np.bincount(clusters)) % BLOCK_DOCUMENTS == 0
    return np.lexsort((norms, clusters)), B.run_lengths(is_block_start)
