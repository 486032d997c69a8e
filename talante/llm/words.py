"""Split batches of texts into words stored in flat NumPy arrays, avoiding per-word Python loops."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
# The golden-ratio increment and the two finaliser multipliers of SplitMix64.
_STEP, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
# Chunk size small enough to stay in the CPU cache across all steps of a computation.
CACHED_ROWS = 16_000
_PREFIX_MASKS = np.uint64([256**count - 1 for count in range(9)])


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def _ascii_except(excluded: str) -> bytes:
    return bytes(code for code in range(128) if chr(code) not in excluded)


# Byte translation tables for word splitting. All of them lowercase A-Z, and none splits on
# non-ASCII characters.
NON_SPACE = _make_separator_table(_WHITE_SPACE)
ALPHANUMERIC = _make_separator_table(
    _ascii_except(string.ascii_letters + string.digits)
)
ALPHABETIC = _make_separator_table(_ascii_except(string.ascii_letters))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    `data` stores each word followed by one space. Word `i` begins at byte offset `starts[i]`, and
    text `t` contains the words from `bounds[t]` up to but excluding `bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    _source: np.ndarray
    _source_starts: np.ndarray
    _source_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator_table: bytes) -> "Words":
        """Split texts into words. A null text has no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        _, offsets, content = padded.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
        source = np.frombuffer(
            content[: offsets[-1]].to_pybytes().translate(separator_table), np.uint8
        )
        in_word = source != _SPACE
        prev_in_word = np.roll(in_word, 1)
        source_starts = np.flatnonzero(in_word & ~prev_in_word)
        data = source[in_word | prev_in_word]
        starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        return cls(
            data,
            starts,
            np.searchsorted(source_starts, offsets),
            source,
            source_starts,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return each word as bytes, including its trailing space."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct `strings` and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )

    def distinct_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Like `vocabulary`, with a 64-bit hash in place of each distinct word."""
        vocab, vocab_idx = self.vocabulary()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64), vocab_idx

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.take(*self.distinct_hashes())

    def keys(self) -> np.ndarray:
        """Return a 64-bit key per word: its first 8-byte block plus a hash of each later block.

        Keys distinguish words like `hashes` and are cheaper, but are not uniformly distributed.
        """
        blocks = np.ndarray(len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1)
        starts = self.starts[:-1]
        sizes = np.diff(self.starts)
        keys = blocks[starts] & _PREFIX_MASKS.take(sizes, mode="clip")
        long_idx = np.flatnonzero(sizes > 8)
        n_extra = (sizes[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_extra)
        masks = _PREFIX_MASKS.take(sizes[word_idx] - offsets, mode="clip")
        np.add.at(
            keys,
            word_idx,
            hash_rows(blocks[starts[word_idx] + offsets] & masks, offsets),
        )
        return keys

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end word indices of each `size`-word shingle, and per-text offsets.

        A text shorter than `size` yields one shingle, or none if it has no words.
        """
        counts = self.counts
        n_shingles = np.maximum(counts - size + 1, counts > 0)
        first = concat_ranges(self.bounds[:-1], n_shingles)
        return (
            first,
            first + np.repeat(np.minimum(counts, size), n_shingles),
            sizes_to_offsets(n_shingles),
        )

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def spans(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to start and end offsets within their texts, in code points."""
        continuations = np.flatnonzero((self._source & 0xC0) == 0x80)

        def to_code_points(offsets: np.ndarray) -> np.ndarray:
            return offsets - np.searchsorted(continuations, offsets)

        base = to_code_points(self._source_bounds[self.text_of(first)])
        stop = (
            self._source_starts[end - 1] + self.starts[end] - self.starts[end - 1] - 1
        )
        return (
            to_code_points(self._source_starts[first]) - base,
            to_code_points(stop) - base,
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of integer columns. Column order matters."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), CACHED_ROWS):
        state = hashes[start : start + CACHED_ROWS]
        for column in columns:
            state += column[start : start + CACHED_ROWS].astype(np.uint64, copy=False)
            state += _STEP
            state ^= state >> 30
            state *= _MIX_1
            state ^= state >> 27
            state *= _MIX_2
        state ^= state >> 31
    return hashes


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def to_list_array(row_idx: np.ndarray, values: pa.Array, size: int) -> pa.Array:
    """Group `values` into `size` lists by `row_idx`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(size + 1)), values
    )
