"""Store token ids in raw binary shards, with constant-time lookup by document key.

Reading the shards in file name order yields the whole corpus in ascending ``doc_id`` order. The
index is hash-partitioned by key, and each partition is a minimal perfect hash built by one task;
see ``token_format`` for the file layout. Executors read and write the files directly, so the
directory must be on shared storage.
"""

import json
import math
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import split_record_batches, iter_key_slices
from tillhouse.llm.columns import or_empty
from tillhouse.llm.token_encoder import TokenEncoder
from tillhouse.llm.token_format import SLOT_DTYPE, TokenStoreFiles
from tillhouse.operators.ordered import running_sum
from tillhouse.runtime import freeing_shuffles, register_package_by_value
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize

_MANIFEST = "store.json"
_KEY_SCHEMA = "doc_id long, copy long"
_PART_SALT, _FINGERPRINT_SALT = 1, 2
_IDS_PER_READ = 2**20


class TokenStore:
    """Reader for a completed store, keyed by ``doc_id`` and ``copy`` (0 unless the id repeats)."""

    def __init__(self, spark: SparkSession, path: str):
        self._home = Location(spark, path).absolute()
        manifest = json.loads((self._home / _MANIFEST).read_text())
        self.id_type = np.dtype(manifest["id_type"])
        self.index_parts = manifest["index_parts"]

    def keys(self) -> DataFrame:
        """Return the keys of all stored documents."""
        return self._home.spark.read.schema(_KEY_SCHEMA).parquet(
            (self._home / "keys").path
        )

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return one document's token ids, or ``None`` if it is not stored.

        Takes four small reads and does not run a Spark job.
        """
        files = TokenStoreFiles(self._home.path)
        itemsize = self.id_type.itemsize
        part = _hash_key(_PART_SALT, doc_id, copy) % self.index_parts
        _, slots = files.find(
            part, np.array([_hash_key(_FINGERPRINT_SALT, doc_id, copy)])
        )
        for shard, offset, length in slots[["shard", "offset", "length"]].tolist():
            payload = files.read_shard(shard, offset * itemsize, length * itemsize)
            return np.frombuffer(payload, self.id_type)
        return None

    def lookup(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return the key, ``ids`` and corpus offset ``start`` for each matching row of ``keys``.

        With ``packed``, ``ids`` is a binary column of little-endian 32-bit integers, which is much
        cheaper to transfer.
        """
        register_package_by_value()
        path, id_type = self._home.path, self.id_type

        def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files = TokenStoreFiles(path)
            for batch in batches:
                for part_keys in (
                    batch[rows] for rows in iter_key_slices(batch["part"].to_numpy())
                ):
                    part = part_keys["part"][0].as_py()
                    fingerprints = part_keys["fingerprint"].to_numpy()
                    is_stored, slots = files.find(part, fingerprints)
                    matched = {
                        name: part_keys[name].filter(is_stored)
                        for name in ("doc_id", "copy")
                    }
                    yield pa.record_batch(
                        matched | {name: slots[name] for name in SLOT_DTYPE.names[1:]}
                    )

        def read_token_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            files = TokenStoreFiles(path)
            for batch in batches:
                yield from _read_documents(files, id_type, batch, packed)

        hashed_keys = _add_hash_columns(keys.select("doc_id", "copy"), self.index_parts)
        locations = _sort_by_range(hashed_keys, "part", "fingerprint").mapInArrow(
            probe_index,
            f"{_KEY_SCHEMA}, start long, offset long, shard int, length int",
        )
        sorted_locations = _sort_by_range(materialize(locations), "shard", "offset")
        ids_sql_type = "binary" if packed else "array<int>"
        return sorted_locations.mapInArrow(
            read_token_ids, f"{_KEY_SCHEMA}, start long, ids {ids_sql_type}"
        )


def write_token_store(
    docs: DataFrame, path: str, encoder: TokenEncoder, keys_per_part: int = 250_000
) -> TokenStore:
    """Encode each ``text`` in full and store it by ``doc_id``. The target directory must be empty.

    A null or empty text is stored as just the end token id. Null document ids sort last. Rows with
    the same ``doc_id`` are all stored, ordered by text hash, as copies 0, 1 and so on. Empty input
    produces an empty store. There is one shard per shuffle partition, and the store can be opened
    only after the write completes.
    """
    register_package_by_value()
    spark = docs.sparkSession
    store_dir = Location(spark, path).absolute()
    if store_dir.names():
        raise FileExistsError(f"{store_dir} is not empty")
    store_dir.publish_text("_STARTED", "")

    with freeing_shuffles(spark):
        locations = _add_start_and_copy(
            materialize(_write_shards(docs, store_dir.path, encoder))
        )
        locations.select("doc_id", "copy").write.parquet((store_dir / "keys").path)
        n_parts = max(math.ceil(locations.count() / keys_per_part), 1)
        _write_index(locations, store_dir.path, n_parts)
    store_dir.publish_text(
        _MANIFEST, json.dumps({"id_type": encoder.id_type.str, "index_parts": n_parts})
    )
    return TokenStore(spark, path)


def _write_shards(docs: DataFrame, path: str, encoder: TokenEncoder) -> DataFrame:
    """Return each document's ``shard``, ``offset`` and ``length``.

    The shards are written as a side effect of evaluating the result.
    """

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with TokenStoreFiles(path).new_shard(shard) as file:
            for batch in split_record_batches(chain([first_batch], batches), "text"):
                payloads = [encoder.encode(text) for text in batch["text"].to_pylist()]
                file.write(np.concatenate(payloads).tobytes())
                lengths = np.array([len(ids) for ids in payloads])
                offsets = tokens_written + np.cumsum(lengths) - lengths
                tokens_written += lengths.sum()
                columns = [
                    batch["doc_id"],
                    np.full(len(batch), shard),
                    offsets,
                    lengths,
                ]
                yield pa.record_batch(columns, ["doc_id", "shard", "offset", "length"])

    texts = docs.select(
        col("doc_id").cast("long"),
        or_empty("text").cast("binary").alias("text"),
        # Salt with the source partition id so heavily duplicated rows can span several shards.
        spark_partition_id().alias("origin"),
    )
    sorted_texts = _sort_by_range(
        texts, asc_nulls_last("doc_id"), xxhash64("text"), "origin"
    )
    return sorted_texts.mapInArrow(
        write_shard, "doc_id long, shard long, offset long, length long"
    )


def _add_start_and_copy(locations: DataFrame) -> DataFrame:
    """Add each document's corpus offset (``start``) and index among duplicate ids (``copy``)."""
    sizes = locations.groupBy("shard").agg(F.sum("length").alias("size"))
    shards = running_sum(sizes, ["shard"], {"end": col("size")})
    numbered = running_sum(locations, ["shard", "offset"], {"copy": lit(1)}, ["doc_id"])
    start = col("end") - col("size") + col("offset")
    columns = {"start": start, "copy": col("copy") - 1}
    return materialize(
        numbered.join(shards, "shard").withColumns(columns).drop("end", "size")
    )


def _write_index(locations: DataFrame, path: str, n_parts: int) -> None:
    def write_part(entries: pa.Table) -> pa.Table:
        stored = entries.filter(entries["fingerprint"].is_valid())
        slots = np.rec.fromarrays(
            [stored[name].to_numpy() for name in SLOT_DTYPE.names], SLOT_DTYPE
        )
        TokenStoreFiles(path).write_index(entries["part"][0].as_py(), slots)
        return pa.table({"n_keys": [len(slots)]})

    all_parts = locations.sparkSession.range(n_parts).toDF("part")
    entries = _add_hash_columns(locations, n_parts).select("part", *SLOT_DTYPE.names)
    by_part = entries.unionByName(all_parts, allowMissingColumns=True).groupBy("part")
    by_part.applyInArrow(write_part, "n_keys long").write.format("noop").mode(
        "append"
    ).save()


def _read_documents(
    files: TokenStoreFiles, id_type: np.dtype, slots: pa.RecordBatch, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Read token ids, coalescing adjacent documents in a shard into reads of bounded size."""
    shard, offset, length = (
        slots[name].to_numpy() for name in ("shard", "offset", "length")
    )
    batch_offset = np.cumsum(length) - length
    for rows in iter_key_slices(
        shard, offset - batch_offset, batch_offset // _IDS_PER_READ
    ):
        bounds = np.concatenate([[0], np.cumsum(length[rows])])
        first_byte = offset[rows.start] * id_type.itemsize
        n_bytes = bounds[-1] * id_type.itemsize
        ids = np.frombuffer(
            files.read_shard(shard[rows.start], first_byte, n_bytes), id_type
        )
        if packed:
            ids_column = pa.array(
                [chunk.tobytes() for chunk in np.split(ids.astype("<u4"), bounds[1:-1])]
            )
        else:
            ids_column = pa.ListArray.from_arrays(
                bounds.astype(np.int32), ids.astype(np.int32)
            )
        yield slots[rows].select(["doc_id", "copy", "start"]).append_column(
            "ids", ids_column
        )


def _sort_by_range(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _add_hash_columns(keys: DataFrame, n_parts: int) -> DataFrame:
    def hash_with_salt(salt: int) -> Column:
        return xxhash64(lit(salt).cast("long"), "copy", "doc_id")

    long_keys = keys.withColumns(
        {name: col(name).cast("long") for name in ("doc_id", "copy")}
    )
    return long_keys.withColumns(
        {
            "part": pmod(hash_with_salt(_PART_SALT), lit(n_parts)),
            "fingerprint": hash_with_salt(_FINGERPRINT_SALT),
        }
    )


def _hash_key(salt: int, doc_id: int | None, copy: int) -> int:
    """Reproduce Spark's ``xxhash64``: hash each non-null value, seeded with the previous hash."""
    state = 42
    for value in (salt, copy, doc_id):
        if value is not None:
            state = xxh64_intdigest(struct.pack("<q", value), state)
    return struct.unpack("<q", struct.pack("<Q", state))[0]
