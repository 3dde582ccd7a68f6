"""Vectorised helpers that represent Arrow string and list columns as a flat NumPy array plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values`` into the distinct values, in order of appearance, and indices into them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def index_of(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is not found."""
    return (
        pc.index_in(pa.array(values), pa.array(value_set))
        .fill_null(len(value_set))
        .to_numpy()
    )


def byte_view(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, which must not contain nulls."""
    array = _combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_view(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a numeric list column, which must not contain nulls."""
    array = _combine_chunks(column)
    return array.flatten().to_numpy(), lengths_to_offsets(
        array.value_lengths().to_numpy()
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slice_by_bytes(column: ArrowColumn, target_bytes: int) -> Iterator[slice]:
    """Split a string column into row slices of about ``target_bytes`` each. Longer strings are not split."""
    starts = lengths_to_offsets(pc.binary_length(column).to_numpy())[:-1]
    boundaries = run_offsets(starts // target_bytes).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 4 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound per-batch memory usage."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word, and the row offsets. Splits on ASCII whitespace and ignores ASCII case."""
    data, offsets = byte_view(texts)
    data = data | (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)

    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = splitmix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_chunks)
    byte_pos = 8 * concat_ranges(np.ones_like(long_words), n_tail_chunks)
    tail_hashes = splitmix64(
        chunks[starts[word_idx] + byte_pos]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_pos, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        splitmix64(tail_hashes + byte_pos.astype(np.uint64) * ODD_MULTIPLIER),
    )
    return splitmix64(hashes), np.searchsorted(starts, offsets)
