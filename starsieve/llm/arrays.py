"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def release_memory() -> None:
    """Release unused Arrow memory to the OS so that workers do not hold it through later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the value offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def iter_text_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 16
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts to bound memory use. Nulls become empty strings."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + max_rows)
        yield texts[start:stop].fill_null("")
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning dictionary-encoded words and their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(word_lists)
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    row_indices = lengths_to_parent_indices(list_lengths(word_lists))
    if not is_nonempty.all():
        words = words.filter(is_nonempty)
        row_indices = row_indices[is_nonempty]
    return words.dictionary_encode(), row_indices


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values (unsorted) and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer with SplitMix64, giving pseudorandom bits that are stable across tasks."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes that Spark can move as an opaque value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(content: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(content.as_buffer()).read_all()
