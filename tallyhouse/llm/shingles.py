"""MinHash signatures and exact Jaccard similarity over the word shingles of a batch of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.batches import Words, combine_hashes, hash_strings, start_offsets

# Incidence matrix chunks of this size are small enough that their product is exact in float32.
_CELLS_PER_MATMUL = 2**22


class Shingles:
    """The word n-grams of length ``size`` in each text. A shorter text, even an empty one, is a single shingle."""

    def __init__(self, texts: pa.Array, size: int):
        self._words, self._size = Words.of(texts), size
        padded_lengths = np.maximum(self._words.counts, size)
        # Dictionary codes of the words, with short texts padded with -1.
        self._codes = np.full(padded_lengths.sum(), -1, np.int32)
        self._codes[
            _concat_ranges(self._words.counts, start_offsets(padded_lengths))
        ] = self._words.codes
        self._counts = padded_lengths - size + 1
        self._starts = _concat_ranges(self._counts, start_offsets(padded_lengths))

    def minhashes(self, multipliers: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every text's minimum shingle hash under the permutation defined by each odd 32-bit multiplier."""
        word_hashes = np.append(hash_strings(self._words.vocabulary), np.uint64(1))[
            self._codes
        ]
        hashes = np.zeros(len(word_hashes) - self._size + 1, np.uint64)
        for offset in range(self._size):
            hashes = combine_hashes(hashes, word_hashes[offset : offset + len(hashes)])
        hashes = hashes[self._starts].astype(np.uint32)
        text_offsets = start_offsets(self._counts)
        permuted = np.empty_like(hashes)
        for multiplier in multipliers:
            yield np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), text_offsets
            )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity matrix of ``left`` by ``right`` texts, comparing words, not hashes."""
        text_indices, shingle_ids = self._distinct()
        set_sizes = np.bincount(text_indices)
        # Only shingles that occur in more than one text get a column in the incidence matrix.
        is_shared = np.bincount(shingle_ids) > 1
        text_indices = text_indices[is_shared[shingle_ids]]
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        intersection = np.zeros((len(left), len(right)))
        chunk_width = max(min(_CELLS_PER_MATMUL // len(set_sizes), is_shared.sum()), 1)
        for chunk_start in range(0, is_shared.sum(), chunk_width):
            entries = slice(
                *np.searchsorted(columns, [chunk_start, chunk_start + chunk_width])
            )
            incidence = np.zeros((len(set_sizes), chunk_width), np.float32)
            incidence[text_indices[entries], columns[entries] - chunk_start] = 1
            intersection += incidence[left] @ incidence[right].T
        return np.where(
            left[:, None] == right,
            1.0,
            intersection / (set_sizes[left, None] + set_sizes[right] - intersection),
        )

    def _distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle id) pairs as two arrays, sorted by shingle id."""
        windows = sliding_window_view(self._codes, self._size)[self._starts]
        shingle_bytes = pa.Array.from_buffers(
            pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
        )
        shingle_ids = (
            shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        pairs = np.sort(
            shingle_ids << 32 | np.repeat(np.arange(len(self._counts)), self._counts)
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs.astype(np.int32), pairs >> 32


def _concat_ranges(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all i."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())
