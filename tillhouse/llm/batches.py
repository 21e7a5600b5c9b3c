"""NumPy and Arrow helpers for processing batches within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_BYTES = 2**20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def unpack_id_lists(packed: Iterable[bytes]) -> pa.Array:
    """Convert byte strings of native-endian 32-bit integers to an Arrow list array."""
    buffer, offsets = bytearray(), [0]
    for ids in packed:
        buffer += ids
        offsets.append(len(buffer) // 4)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.frombuffer(buffer, np.int32)
    )


def iter_key_slices(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with equal keys."""
    changes = np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    bounds = [0, *changes.tolist(), len(keys[0])]
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]) if start < end)


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text arrays into chunks of about 1 MB to limit the size of intermediate results."""
    return (texts[rows] for texts in batches for rows in _slice_by_bytes(texts))


def split_record_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of ``text_col``, like ``iter_text_chunks``."""
    return (
        batch[rows] for batch in batches for rows in _slice_by_bytes(batch[text_col])
    )


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    return iter_key_slices(
        np.cumsum(pc.binary_length(texts).to_numpy()) // _BATCH_BYTES
    )
