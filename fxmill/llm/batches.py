"""Words and n-gram hashes of a batch of texts, as NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 << 20
BATCH_ROWS = 4096


class Words(NamedTuple):
    """The words of some texts in reading order, each as an index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return parent_indices(self.lengths)


def bounded_slices(
    sizes: Sequence[int], max_bytes: int, max_rows: int
) -> Iterator[slice]:
    """Cut rows of these sizes into runs of about ``max_bytes``. A larger row ends its run."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = min(
            int(np.searchsorted(ends, before + max_bytes)) + 1,
            start + max_rows,
            len(ends),
        )
        yield slice(start, stop)
        start = stop


def runs(sizes: Sequence[int]) -> Iterator[slice]:
    """Cut rows of these sizes into runs of about ``BATCH_BYTES``. A larger row ends its run.

    Afterwards Arrow's spare memory goes back to the system, since a worker outlives its task and would keep it.
    """
    yield from bounded_slices(sizes, BATCH_BYTES, BATCH_ROWS)
    pa.default_memory_pool().release_unused()


def slice_by_size(texts: pa.Array) -> Iterator[slice]:
    return runs(pc.binary_length(texts).fill_null(0).to_numpy())


def split_batches(
    batches: Iterable[pa.RecordBatch], name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The batches cut by the size of one column, so that memory does not depend on the session's settings."""
    return (batch[part] for batch in batches for part in slice_by_size(batch[name]))


def split_arrays(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    return (texts[part] for texts in arrays for part in slice_by_size(texts))


def split_words(texts: pa.Array) -> Words:
    """Words are the runs between ASCII white space."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = lists.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(lists).to_numpy()[is_word], minlength=len(texts)
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], lengths)


def split_words_at_offsets(
    content: bytes, cuts: np.ndarray, text_starts: np.ndarray
) -> Words:
    """The words between ``cuts`` of texts laid end to end. Both lists of offsets close with the content's size."""
    words = pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(content)
    )
    words = words.dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(np.searchsorted(cuts, text_starts)),
    )


def get_data_buffer(strings: pa.Array) -> pa.Buffer:
    """The bytes of all strings, end to end."""
    whole = pa.LargeListArray.from_arrays(
        [0, len(strings)], strings.cast(pa.large_binary())
    )
    return pc.binary_join(whole, pa.scalar(b"", pa.large_binary()))[0].as_buffer()


def code_points(content: pa.Buffer) -> np.ndarray:
    return np.frombuffer(str(content, "utf-8").encode("utf-32-le"), "<u4")


def hash_strings(strings: pa.Array) -> np.ndarray:
    contents = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(contents)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, places: np.ndarray, order: int) -> np.ndarray:
    """For each word, a hash of the up to ``order`` words of its text that end with it."""
    grams = hashes
    for back in range(1, order):
        grams = np.where(
            places >= back, mix64(mix64(grams) + np.roll(hashes, back)), grams
        )
    return grams


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_positions(lengths: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, each element's place in its list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of spans with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For lists of integers, or of rows of integers, with these lengths laid end to end: each list's sum."""
    totals = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    np.cumsum(values, axis=0, out=totals[1:])
    return np.diff(totals[lengths_to_offsets(lengths)], axis=0)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def run_lengths(starts: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(starts), append=len(starts))


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key among the sorted ``keys``; 0 where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)
