"""On-disk format and task-level I/O for the token store.

``shard-N.bin`` contains only little-endian token ids, so a trainer can memory-map it.
``index-N.mph`` contains the key count, the pilots of a minimal perfect hash over the keys, and one
``SLOT_DTYPE`` record per key. A slot stores a document's location and a fingerprint that
distinguishes the stored key from other keys that hash to the same slot.
"""

import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tillhouse.llm import perfect_hash
from tillhouse.llm.perfect_hash import PILOT_DTYPE

SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("length", "<i4"),
    ]
)
_HEADER_FORMAT = "<8sQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"TOKMPH01"


class TokenStoreFiles:
    """Reads and writes a token store's files on any file system supported by Arrow."""

    def __init__(self, path: str):
        uri = path if path.startswith("/") else quote(path, safe=":/@")
        self._files, self._folder = FileSystem.from_uri(uri)

    def new_shard(self, shard_id: int):
        return self._published(f"shard-{shard_id:06}.bin")

    def read_shard(self, shard_id: int, byte_offset: int, n_bytes: int) -> bytes:
        with self._open(f"shard-{shard_id:06}.bin") as file:
            return _read_exactly(file, byte_offset, n_bytes)

    def write_index(self, partition_id: int, slots: np.ndarray) -> None:
        keys = slots["fingerprint"].astype(np.uint64)
        pilots = perfect_hash.find_pilots(keys)
        key_pilots = pilots[perfect_hash.compute_buckets(keys, len(keys))]
        order = np.argsort(perfect_hash.compute_slots(keys, key_pilots, len(keys)))
        with self._published(f"index-{partition_id:06}.mph") as file:
            file.write(struct.pack(_HEADER_FORMAT, _MAGIC, len(keys)))
            file.write(pilots.tobytes() + slots[order].tobytes())

    def find(
        self, partition_id: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and their slots. Takes three reads, small for one key."""
        keys = fingerprints.astype(np.uint64)
        with self._open(f"index-{partition_id:06}.mph") as file:
            magic, n_keys = struct.unpack(
                _HEADER_FORMAT, _read_exactly(file, 0, _HEADER_BYTES)
            )
            if magic != _MAGIC:
                raise OSError(f"index {partition_id} in {self._folder} is damaged")
            if not n_keys:
                return np.zeros(len(keys), bool), np.zeros(0, SLOT_DTYPE)
            pilots = _records(
                file,
                _HEADER_BYTES,
                PILOT_DTYPE,
                perfect_hash.compute_buckets(keys, n_keys),
            )
            table_offset = (
                _HEADER_BYTES + PILOT_DTYPE.itemsize * perfect_hash.bucket_count(n_keys)
            )
            slots = _records(
                file,
                table_offset,
                SLOT_DTYPE,
                perfect_hash.compute_slots(keys, pilots, n_keys),
            )
        is_stored = slots["fingerprint"] == fingerprints
        return is_stored, slots[is_stored]

    def _open(self, filename: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._folder}/{filename}")

    @contextmanager
    def _published(self, filename: str) -> Iterator[pa.NativeFile]:
        """Write atomically via a temporary file. Every task attempt writes identical bytes."""
        temp_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path, compression=None) as file:
            yield file
        self._files.move(temp_path, f"{self._folder}/{filename}")


def _records(
    file: pa.NativeFile, table_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    min_index = int(indices.min())
    count = int(np.ptp(indices)) + 1
    buffer = _read_exactly(
        file, table_offset + min_index * dtype.itemsize, count * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype)[indices - min_index]


def _read_exactly(file: pa.NativeFile, byte_offset: int, n_bytes: int) -> bytes:
    content = file.read_at(n_bytes, byte_offset)
    if len(content) != n_bytes:
        raise OSError("a file of the token store is shorter than its index says")
    return content
