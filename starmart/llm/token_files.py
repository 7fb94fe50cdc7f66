"""Token ids of documents in files that store each id in the fewest bits its vocabulary needs.

A store is a folder with two Parquet tables:

* ``blocks``: packed ids of consecutive documents in ascending ``doc_id`` order. A block has the ids as bits
  (lowest bit first, ``bits`` each, one after the other), its documents with their lengths, and its offset
  within its shard. The ids ``a`` to ``b`` of a block lie in bits ``a * bits`` to ``b * bits``, so any range
  is read without what precedes it.
* ``shards``: the offset of each shard within the whole store.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.arrow import arrow_schema, map_arrow, small_batches
from starmart.llm.word_encoder import read_tokenizer, worker_encoder

BLOCK_IDS = 1 << 16
_BLOCK = (
    "shard int, block int, shard_offset long, n_ids long, bits int, doc_ids array<long>, lengths array<long>, ids binary"
)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    parts = []
    for start in range(0, len(ids), BLOCK_IDS):  # a multiple of 8 ids ends on a whole byte
        part = ids[start : start + BLOCK_IDS].astype("<u4")
        parts.append(np.packbits((part[:, None] >> np.arange(bits, dtype="<u4")).astype("u1") & 1, bitorder="little"))
    return b"".join(part.tobytes() for part in parts)


def unpack_bits(packed: bytes, bits: int, start: int, n: int) -> np.ndarray:
    """The ``n`` ids from position ``start`` on, as unsigned 32-bit numbers; reads only their bytes."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", n, start * bits // 8).astype("<u4")
    out = np.zeros(n, "<u4")
    for done in range(0, n, BLOCK_IDS):
        some = min(BLOCK_IDS, n - done)
        first = (start + done) * bits
        held = np.frombuffer(packed, "u1", (first + some * bits + 7) // 8 - first // 8, first // 8)
        flags = np.unpackbits(held, bitorder="little")[first % 8 :][: some * bits].reshape(some, bits)
        out[done : done + some] = flags @ (1 << np.arange(bits, dtype="<u4"))
    return out


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encode ``text`` of ``docs`` (null: empty), end each document with ``end_id`` and write a store at ``path``.

    Documents lie in ascending ``doc_id`` order, null first; repeated ids keep one entry each, ordered by text.
    Very long texts get a block of their own. An empty table gives an empty store. Other columns are ignored.
    ``path`` must not exist.
    """
    definition = read_tokenizer(tokenizer_path)
    bits = max(1, (max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id)).bit_length())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        encoder, blocks, offset = worker_encoder(definition), count(), 0
        waiting: list[tuple[int, int | None, bytes]] = []

        def flush():
            nonlocal offset
            ids = np.frombuffer(b"".join(x[2] for x in waiting), "<u4")
            row = {
                "shard": waiting[0][0], "block": next(blocks), "shard_offset": offset, "n_ids": len(ids), "bits": bits,
                "doc_ids": [x[1] for x in waiting], "lengths": [len(x[2]) // 4 for x in waiting],
                "ids": pack_bits(ids, bits),
            }
            offset += len(ids)
            waiting.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in small_batches(batches, "text"):
            encoded = encoder.encode(batch.column("text"))
            held = sum(len(x[2]) for x in waiting)
            for shard, doc_id, ids in zip(batch.column("shard").to_pylist(), batch.column("doc_id").to_pylist(), encoded):
                waiting.append((shard, doc_id, ids + end))
                held += len(ids) + 4
                if held >= 4 * BLOCK_IDS:
                    yield flush()
                    held = 0
        if waiting:
            yield flush()

    schema = arrow_schema(_BLOCK)
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
    )
    map_arrow(ordered, pack, _BLOCK).write.option("compression", "zstd").parquet(f"{path}/blocks")
    spark = docs.sparkSession
    totals = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    totals.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids before it in the store), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit numbers)."""

    def unpack(batches):
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                lengths = np.array(row["lengths"], np.int64)
                ids = unpack_bits(row["ids"], row["bits"], 0, row["n_ids"])
                ends = np.cumsum(lengths)
                first = row["shard_start"] + row["shard_offset"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(first + ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)], pa.binary()),
                    ],
                    schema=schema,
                )

    columns = "doc_id long, start long, n_tokens long, ids binary"
    schema = arrow_schema(columns)
    blocks, shards = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/shards")
    return map_arrow(blocks.join(F.broadcast(shards), "shard"), unpack, columns)  # shards: one row per written file


def read_token_range(spark: SparkSession, path: str, start: int, n: int) -> np.ndarray:
    """The ``n`` ids from position ``start`` of the whole store on; reads only the blocks that hold them."""
    first = F.col("shard_start") + F.col("shard_offset")
    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/shards")), "shard")
    found = (
        blocks.where((first < start + n) & (first + F.col("n_ids") > start))
        .select(first.alias("first"), "n_ids", "bits", "ids")
        .orderBy("first")
        .collect()
    )
    parts = []
    for row in found:
        a, b = max(start - row["first"], 0), min(start + n - row["first"], row["n_ids"])
        parts.append(unpack_bits(bytes(row["ids"]), row["bits"], a, b - a))
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")

