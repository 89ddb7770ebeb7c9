"""Helpers for processing Arrow batches with NumPy inside a task.

Nested lists are stored as flat values plus *offsets*: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths, dtype=np.int64)
    indices = np.repeat(starts + lengths - ends, lengths)
    indices += np.arange(len(indices))
    return indices


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def as_records(matrix: np.ndarray) -> np.ndarray:
    """View each matrix row as a single value that sorts and compares bytewise."""
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices with total weight at most `limit`, excluding each slice's last item."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
        )
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_slices(texts: pa.Array, max_bytes: int = 2**20) -> Iterator[slice]:
    """Return slices of whole texts, small enough for the derived arrays to fit in the CPU cache."""
    return slices_by_weight(byte_lengths(texts) + 1, max_bytes)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the bytes of one list."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def gather_lists(lists: pa.Array, indices: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Flatten the lists at `indices` of a `binary_array`. Arrow copies whole lists; NumPy would copy elementwise."""
    _, offsets, values = lists.take(indices).buffers()
    return np.frombuffer(
        values or b"", np.uint8, np.frombuffer(offsets, np.int32, len(indices) + 1)[-1]
    ).view(dtype)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: float = np.inf
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer `key` so that no group of up to `max_bytes` is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = run_offsets(keys)[-2]
        continues_group = not last_group_start and (
            not buffered or buffered[-1][key][0].as_py() == keys[0]
        )
        if not continues_group or sum(part.nbytes for part in buffered) > max_bytes:
            output_batch, buffered = (
                pa.concat_batches([*buffered, batch[:last_group_start]]),
                [],
            )
            yield output_batch
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: float = np.inf
) -> Iterator[pa.RecordBatch]:
    """Rebatch like `rebatch_by_key`, but yield a separate batch for each group."""
    for batch in rebatch_by_key(batches, key, max_bytes):
        yield from (
            batch[start:end]
            for start, end in pairwise(run_offsets(batch[key].to_numpy()))
        )


def release_memory() -> None:
    """Release freed memory to the OS. Allocators retain it, and idle workers stay alive after their tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


@contextmanager
def one_allocator() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy. With separate pools, a task uses the sum of their peaks."""
    previous_pool = pa.default_memory_pool()
    release_memory()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        release_memory()
