"""Corpus chunks, and counting keys across them without hot groups.

Operators that compare whole texts first pack the rows into *chunks*: a few
megabytes of rows as one compressed Arrow message, with a chunk number. All
columns travel inside, so rows need no unique key, and nulls, repeated rows and
any extra columns survive. Chunks are checkpointed, so a lost executor cannot
change which rows a chunk holds.

:func:`count_keys` then tells every chunk how often each of its 64-bit keys
occurs in the whole corpus. A chunk sends each distinct key once, so a key held
by a third of all rows costs one entry per chunk and no task receives more than
its even share of the key range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.session import checkpoint_root

CHUNK_BYTES = 4 << 20
KEYS_PER_BUCKET = 1 << 21
ROW_BITS = 20
COMPRESSION_LEVEL = 5
CHUNK_SCHEMA = "chunk long, n_bytes long, rows binary"


def reliable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def by_key(df: DataFrame) -> DataFrame:
    """Have joins with ``df`` meet on their keys in a shuffle, for tables that grow with the corpus.

    Left to itself Spark may gather such a table on the driver to send it to all tasks,
    and several of them take a good part of the driver's memory.
    """
    return df.hint("merge")


def to_chunks(df: DataFrame, text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Pack rows into checkpointed chunks of about ``chunk_bytes`` of ``text``.

    A chunk holds at least one row; a longer text gets a chunk of its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << ROW_BITS
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", COMPRESSION_LEVEL))
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            group = np.cumsum(sizes) // chunk_bytes
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                if lo == hi:
                    continue
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.slice(lo, hi - lo))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number], pa.int64()),
                        pa.array([int(sizes[lo:hi].sum())], pa.int64()),
                        pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                    ],
                    names=["chunk", "n_bytes", "rows"],
                )
                number += 1

    return reliable(df.mapInArrow(pack, CHUNK_SCHEMA))


def open_rows(data) -> pa.Table:
    """The rows of one chunk."""
    return pa.ipc.open_stream(data).read_all()


def row_numbers(chunk: int, n: int) -> np.ndarray:
    """Numbers of a chunk's rows, unique in the corpus."""
    return (np.int64(chunk) << ROW_BITS) + np.arange(n, dtype=np.int64)


def attach(chunks: DataFrame, values: DataFrame, name: str = "values") -> DataFrame:
    """Bring one ``value`` per row number back to its chunk, in row order.

    ``values`` has ``row`` and ``value``; a chunk gets the list of its values.
    """
    ordered = values.groupBy(F.shiftright("row", ROW_BITS).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("row", "value"))).alias(name)
    )
    return chunks.join(by_key(ordered.select("chunk", F.transform(name, lambda x: x["value"]).alias(name))), "chunk")


def texts_of(table: pa.Table, text: str = "text") -> list[bytes]:
    """UTF-8 texts of a chunk; a null text is empty."""
    column = table.column(text).cast(pa.large_string()).cast(pa.large_binary())
    return [value or b"" for value in column.to_pylist()]


def total_bytes(chunks: DataFrame) -> int:
    return int(chunks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0])


def with_columns(schema: T.StructType, added: str) -> T.StructType:
    """``schema`` plus the ``added`` columns, which replace columns of the same name."""
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    return T.StructType([f for f in schema if f.name.lower() not in names] + new.fields)


def map_chunks(chunks: DataFrame, function: Callable[..., dict], schema: T.StructType, added: list[str]) -> DataFrame:
    """Unpack chunks again, adding the columns that ``function(rows, *extras)`` returns.

    ``extras`` are the columns of ``chunks`` after the first three.
    """
    extras = chunks.columns[3:]
    kept = [f.name for f in schema if f.name not in added]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = open_rows(batch.column("rows")[i].as_buffer())
                new = function(rows, *(batch.column(c)[i].as_py() for c in extras))
                table = pa.table([rows.column(c) for c in kept] + [new[c] for c in added], names=kept + added)
                yield from table.combine_chunks().to_batches()

    return chunks.mapInArrow(unpack, schema)


def _encode(keys: np.ndarray, counts: np.ndarray, width: int) -> bytes:
    """Sorted keys as differences in byte planes, which general compression shrinks well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = steps.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]
    return planes.T.tobytes() + counts.tobytes()


def _decode(data, width: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(data, np.uint8).reshape(width + 1, -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, 8 - width :] = planes[:width].T
    return np.cumsum(wide.view(">u8").ravel().astype(np.uint64)), planes[width]


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs, up to 255."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return keys[first], np.minimum(np.diff(first, append=len(keys)), 255).astype(np.uint8)


def count_keys(
    chunks: DataFrame,
    keys_of: Callable[..., tuple[np.ndarray, np.ndarray]],
    expected_keys: int,
    key_bits: int = 64,
) -> DataFrame:
    """Corpus-wide counts of the keys of every chunk: ``chunk, counts``.

    ``keys_of(rows, *extras)`` returns distinct sorted uint64 keys and their
    counts (uint8). ``counts`` holds one byte for each of these keys, in their
    order: the sum over all chunks, up to 255. With ``key_bits`` under 64 only
    the leading bits are compared, so a count can be too high but never too low.
    The number of buckets follows ``expected_keys``, so a bucket keeps its size
    as the corpus grows.
    """
    bits = max(0, int(np.ceil(np.log2(max(1, expected_keys / KEYS_PER_BUCKET)))))
    key_bits = min(64, max(key_bits, bits + 8))
    width = (key_bits - bits + 7) // 8
    drop = np.uint64(64 - key_bits)
    extras = chunks.columns[3:]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = open_rows(batch.column("rows")[i].as_buffer())
                keys, counts = keys_of(rows, *(batch.column(c)[i].as_py() for c in extras))
                edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else []
                cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                mask = np.uint64((1 << (64 - bits)) - 1)
                found = [
                    (b, _encode((keys[lo:hi] & mask) >> drop, counts[lo:hi], width))
                    for b, (lo, hi) in enumerate(zip(cuts, cuts[1:]))
                    if hi > lo
                ]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([b for b, _ in found], pa.int32()),
                            pa.array([batch.column("chunk")[i].as_py()] * len(found), pa.int64()),
                            pa.array([x for _, x in found], pa.binary()),
                        ],
                        names=["bucket", "chunk", "data"],
                    )

    def add_up(table: pa.Table) -> pa.Table:
        parts = [_decode(x.as_buffer(), width) for x in table.column("data")]
        keys = np.concatenate([k for k, _ in parts])
        order = np.argsort(keys)
        ordered = keys[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        sums = np.add.reduceat(np.concatenate([c for _, c in parts])[order].astype(np.int64), first)
        out = np.empty(len(keys), np.uint8)
        out[order] = np.repeat(np.minimum(sums, 255).astype(np.uint8), np.diff(first, append=len(keys)))
        ends = np.cumsum([len(k) for k, _ in parts]).tolist()
        return pa.table(
            [
                table.column("bucket"),
                table.column("chunk"),
                pa.array([out[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary()),
            ],
            names=["bucket", "chunk", "counts"],
        )

    sent = chunks.mapInArrow(send, "bucket int, chunk long, data binary")
    added = sent.groupBy("bucket").applyInArrow(add_up, "bucket int, chunk long, counts binary")
    return added.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts"))).alias("counts")).select(
        "chunk", F.transform("counts", lambda x: x["counts"]).alias("counts")
    )


def joined_counts(counts: list[bytes] | None) -> np.ndarray:
    """The counts column of one chunk as an array."""
    return np.frombuffer(b"".join(counts or []), np.uint8)
