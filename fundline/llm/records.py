"""Token sequences in framed binary files, with an offset index for reads in any order.

A shard is a run of records, each::

    length   8 bytes  little-endian size of the payload
    check    4 bytes  masked CRC-32 of the length bytes
    payload           1 byte: bytes per id (2 or 4), plus 128 if the key is null
                      8 bytes: key, little-endian signed
                      the ids, little-endian unsigned
    check    4 bytes  masked CRC-32 of the payload

The mask (rotate, then add a constant) keeps a checksum of data that itself holds
checksums from being trivial. The index is a Parquet table with one row per record:
``key, shard, offset, size, n_tokens, start_in_shard``. A shard's file gets a name of its
own per task attempt and counts only if the index names it, so a task that is lost or run
twice leaves no record missing or doubled.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundline.llm.common import partitions, ship_package, slices, stored, work_dir
from fundline.llm.tokens import encoder

INDEX_SCHEMA = "key long, shard string, offset long, size long, n_tokens long, start_in_shard long"
_HEAD = struct.Struct("<QI")
_KEY = struct.Struct("<Bq")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray) -> bytes:
    """One record."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    payload = _KEY.pack(width | (128 if key is None else 0), key or 0) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Key and ids of one record; raises ValueError if a length or checksum is wrong."""
    if len(record) < _HEAD.size:
        raise ValueError("record cut short")
    size, check = _HEAD.unpack_from(record)
    payload = record[_HEAD.size : _HEAD.size + size]
    if masked_crc(record[:8]) != check or len(record) != _HEAD.size + size + 4:
        raise ValueError("wrong record length")
    if masked_crc(payload) != struct.unpack_from("<I", record, _HEAD.size + size)[0]:
        raise ValueError("wrong record checksum")
    flags, key = _KEY.unpack_from(payload)
    return (None if flags & 128 else key), np.frombuffer(payload, dtype=f"<u{flags & 127}", offset=_KEY.size)


def _open(uri: str, write: bool = False):
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri if ":" in uri else f"file://{uri}")
    return store.open_output_stream(path) if write else store.open_input_file(path)


def write_token_records(df: DataFrame, definition: str, key: str = "doc_id", text: str = "text", end: int | None = None) -> DataFrame:
    """Encode ``text`` and write the ids in ascending ``key`` order; returns the index.

    Null and empty texts give records with the end id alone; null keys come first; rows of
    one key are ordered by their text's hash and all kept. Other columns are ignored, an
    empty table gives an empty index. ``definition`` is a tokenizer file's content, whose
    size does not depend on the data.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = f"{work_dir(spark, 'records')}/shards"
    sent = spark.sparkContext.broadcast(definition)
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    rows = rows.repartitionByRange(partitions(spark), *order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(sent.value).encode
        name = f"{folder}/{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.rec"
        out, offset, start = None, 0, 0
        for batch in slices(batches, "text"):
            out = out or _open(name, write=True)
            ids, at = encode(batch["text"], end)
            keys, sizes = batch["key"].to_pylist(), []
            for i, k in enumerate(keys):
                record = frame(k, ids[at[i] : at[i + 1]])
                out.write(record)
                sizes.append(len(record))
            sizes, counts = np.array(sizes, dtype=np.int64), np.diff(at)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "shard": pa.array([name] * len(keys)),
                    "offset": offset + np.cumsum(sizes) - sizes,
                    "size": sizes,
                    "n_tokens": counts,
                    "start_in_shard": start + at[:-1],
                }
            )
            offset, start = offset + int(sizes.sum()), start + int(at[-1])
        if out:
            out.close()

    _make_folder(spark, folder)
    return stored(rows.mapInArrow(write, INDEX_SCHEMA), "records-index")


def _make_folder(spark, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Index batches with the ids of their records, read from the shards and checked."""
    name, source = None, None
    for batch in slices(batches, "shard", 1_000_000):
        found = []
        for key, shard, offset, size in zip(*(batch[c].to_pylist() for c in ("key", "shard", "offset", "size")), strict=True):
            if shard != name:
                if source:
                    source.close()
                name, source = shard, _open(shard)
            source.seek(offset)
            stored_key, ids = unframe(source.read(size))
            if stored_key != key:
                raise ValueError(f"{shard} holds key {stored_key} where the index has {key}")
            found.append(ids)
        yield batch, found
    if source:
        source.close()


def read_token_records(index: DataFrame) -> DataFrame:
    """``key, ids`` of the records that ``index`` names, in its order within each partition.

    The index may be filtered or shuffled first: only the named byte ranges are read.
    """
    def read(batches):
        for batch, found in _records(batches):
            yield pa.record_batch({"key": batch["key"], "ids": pa.array([x.astype(np.int64) for x in found], type=pa.list_(pa.int64()))})

    return index.mapInArrow(read, "key long, ids array<long>")


def token_record_digests(index: DataFrame) -> DataFrame:
    """Read all records back: ``key, start, n_tokens, ids_crc32`` in the files' order.

    ``start`` counts the ids of all records before this one; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    # one row per shard, so the window over all of them stays small
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("_n"), F.regexp_extract("shard", r"/(\d+)-[^/]*$", 1).alias("_nr"))
    before = Window.orderBy("_nr").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rows = index.join(shards, "shard").select("key", "shard", "offset", "size", (F.col("_before") + F.col("start_in_shard")).alias("start"))
    rows = rows.repartitionByRange(partitions(index.sparkSession), "start", "offset").sortWithinPartitions("start", "offset")

    def read(batches):
        for batch, found in _records(batches):
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "start": batch["start"],
                    "n_tokens": pa.array([len(x) for x in found], type=pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in found], type=pa.int64()),
                }
            )

    return rows.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")
