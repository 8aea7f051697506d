"""Serialized sequences in files of length-delimited records, with an index for reads in any order.

A record is the length of its data (64 bits), a checksum of that length, the
data and a checksum of the data, all little-endian.  Checksums are CRC-32C,
rotated and shifted by a constant so that data that holds checksums itself stays
well protected: the layout that TFRecord readers expect.

Each task writes one file.  The index tells where every record starts; it names
only files of tasks that finished, so a task that runs again leaves no traces in
what readers see.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from struct import Struct

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effcast.llm.prefix import running_totals

#: The reversed polynomial of CRC-32C, and the constant added to a rotated checksum.
POLYNOMIAL, MASK = 0x82F63B78, 0xA282EAD8
#: Bytes of a piece whose checksum is taken at once.
SPAN = 2048
#: Bytes around the data of a record: its length, and both checksums.
HEAD, TAIL = 12, 4
#: Rows serialized, and bytes read, at a time.
ROWS, READ = 256, 8 << 20
WRITTEN = "part int, record long, file string, offset long, length long"


class Checksums:
    """Masked CRC-32C of many pieces of data at once."""

    def __init__(self):
        byte = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(POLYNOMIAL), byte >> 1)
        self.after = np.empty((SPAN, 256), dtype=np.uint32)  # effect of a byte with so many bytes after it
        self.after[0] = byte
        for place in range(1, SPAN):
            last = self.after[place - 1]
            self.after[place] = byte[last & 255] ^ (last >> 8)

    def __call__(self, data: bytes, lengths: np.ndarray) -> np.ndarray:
        """Checksums of the consecutive pieces of ``data`` that have these lengths."""
        raw, lengths = np.frombuffer(data, dtype=np.uint8).copy(), lengths.astype(np.int64)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        for place in range(4):  # the register starts with ones, which inverts the first four bytes
            raw[starts[lengths > place] + place] ^= 255
        place = np.repeat(ends.astype(np.uint32), lengths)
        place -= np.arange(1, len(raw) + 1, dtype=np.uint32)  # bytes of the piece after this one
        place &= np.uint32(SPAN - 1)
        place <<= np.uint32(8)
        place |= raw
        effect = self.after.ravel().take(place.astype(np.int64), mode="wrap")
        spans = -(-lengths // SPAN)
        turn = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
        cuts = np.where(turn, np.repeat(ends - spans * SPAN, spans) + turn * SPAN, np.repeat(starts, spans))
        parts = np.bitwise_xor.reduceat(effect, cuts) if len(cuts) else effect
        first = np.cumsum(spans) - spans
        state = np.zeros(len(lengths), dtype=np.uint32)
        for turn in range(int(spans.max(initial=0))):
            own = np.flatnonzero(spans > turn)
            old = state[own]
            moved = self.after[SPAN - 1, old & 255]
            for place in range(1, 4):
                moved = moved ^ self.after[SPAN - 1 - place, (old >> np.uint32(8 * place)) & 255]
            state[own] = moved ^ parts[first[own] + turn]
        unused = np.where(lengths < 4, np.uint64(0xFFFFFFFF) >> (8 * np.minimum(lengths, 4)).astype(np.uint64), 0)
        crc = state ^ unused.astype(np.uint32) ^ np.uint32(0xFFFFFFFF)
        return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(MASK)


def framed(pieces: list[bytes], checksums: Checksums) -> bytes:
    """The records of these pieces of data, one after the other."""
    lengths = np.array([len(piece) for piece in pieces], dtype=np.int64)
    sizes = lengths.astype("<u8")
    of_sizes = checksums(sizes.tobytes(), np.full(len(pieces), 8)).tolist()
    of_data = checksums(b"".join(pieces), lengths).tolist()
    head, tail = Struct("<QI").pack, Struct("<I").pack
    return b"".join(chain.from_iterable(
        (head(size, first), piece, tail(last)) for piece, size, first, last in zip(pieces, sizes.tolist(), of_sizes, of_data)))


def unframed(block: bytes, lengths: np.ndarray, checksums: Checksums) -> list[bytes]:
    """The data of consecutive records; an error if a length or checksum is wrong."""
    starts = np.cumsum(lengths + HEAD + TAIL) - (lengths + HEAD + TAIL)
    pieces = [block[start + HEAD:start + HEAD + length] for start, length in zip(starts.tolist(), lengths.tolist())]
    if framed(pieces, checksums) != block:
        raise ValueError("a record differs from its checksums or its length in the index")
    return pieces


def write(docs: DataFrame, key: str, value: str, serializer: Callable[[], Callable[[list], list[bytes]]],
          out: str) -> DataFrame:
    """Write ``value`` of every row as a record, in ascending order of ``key``, and return the index.

    ``serializer()`` is called once a task and gives a function from a list of
    values, null among them, to the bytes of each.  Files go to ``out/records``,
    which executors must reach through ``pyarrow.fs``; the index goes to
    ``out/index``: ``key``, ``file``, ``offset`` and ``length`` of the data,
    ``part`` and ``record`` (places of the file, and in it) and ``before``, the
    bytes of data in all earlier records.  Null keys come first; rows of one key
    are ordered by a hash of their values.  An empty table gives an empty index.
    """
    slim = docs.select(F.col(key).alias("key"), F.col(value).alias("value"), F.xxhash64(value).alias("tie"))
    ordered = slim.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").drop("tie")
    kind = slim.schema["key"].dataType.simpleString()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialize, checksums, part = serializer(), Checksums(), TaskContext.get().partitionId()
        files, folder = FileSystem.from_uri(f"{out}/records")
        files.create_dir(folder, recursive=True)
        name, offset, record = f"part-{part:06d}-{uuid.uuid4().hex}.records", 0, 0
        with files.open_output_stream(f"{folder}/{name}") as stream:
            for batch in batches:
                for start in range(0, len(batch), ROWS):
                    rows = batch.slice(start, ROWS)
                    pieces = serialize(rows["value"].to_pylist())
                    stream.write(framed(pieces, checksums))
                    lengths = np.array([len(piece) for piece in pieces], dtype=np.int64)
                    ends = offset + np.cumsum(lengths + HEAD + TAIL)
                    yield pa.record_batch({
                        "key": rows["key"], "part": pa.array([part] * len(rows), pa.int32()),
                        "record": pa.array(range(record, record + len(rows)), pa.int64()), "file": [name] * len(rows),
                        "offset": ends - lengths - HEAD - TAIL, "length": lengths})
                    offset, record = int(ends[-1]), record + len(rows)

    ordered.mapInArrow(records, f"key {kind}, {WRITTEN}").write.parquet(f"{out}/written")
    written = docs.sparkSession.read.parquet(f"{out}/written")
    running_totals(written, [], "part", ["record"], {"before": "length"}).withColumnRenamed("key", key).write.parquet(
        f"{out}/index")
    return docs.sparkSession.read.parquet(f"{out}/index")


def fetch(index: DataFrame, out: str, decode: Callable[[bytes], bytes] = bytes, into: str = "data") -> DataFrame:
    """Add the data of each record that ``index`` lists, in the order of its rows.

    Records next to each other are read together.  Checksums are verified, then
    ``decode`` is applied to the data.
    """
    kept = index.schema.names

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums, (files, folder), opened, current = Checksums(), FileSystem.from_uri(f"{out}/records"), None, None
        for batch in batches:
            names, offsets, lengths = batch["file"].to_pylist(), batch["offset"].to_numpy(), batch["length"].to_numpy()
            start = 0
            while start < len(batch):
                stop, end = start, offsets[start]
                while (stop < len(batch) and names[stop] == names[start] and offsets[stop] == end
                       and (stop == start or end - offsets[start] < READ)):
                    end += lengths[stop] + HEAD + TAIL
                    stop += 1
                if names[start] != current:
                    if opened:
                        opened.close()
                    current, opened = names[start], files.open_input_file(f"{folder}/{names[start]}")
                opened.seek(int(offsets[start]))
                pieces = unframed(opened.read(int(end - offsets[start])), lengths[start:stop], checksums)
                columns = [batch[name].slice(start, stop - start) for name in kept]
                yield pa.record_batch([*columns, pa.array(map(decode, pieces), pa.binary())], names=[*kept, into])
                start = stop
        if opened:
            opened.close()

    return index.mapInArrow(records, T.StructType([*index.schema.fields, T.StructField(into, T.BinaryType())]))


def read(spark: SparkSession, out: str, decode: Callable[[bytes], bytes] = bytes) -> DataFrame:
    """All records that ``write`` left in ``out``, file by file: the index and a column ``data``."""
    index = spark.read.parquet(f"{out}/index")
    files = index.agg(F.count_distinct("part")).first()[0] or 1
    return fetch(index.repartitionByRange(files, "part", "record").sortWithinPartitions("part", "record"), out, decode)


def shuffled(spark: SparkSession, out: str, seed: int, tasks: int) -> DataFrame:
    """All records in a random order, spread over so many tasks; one seed always gives one order."""
    drawn = spark.read.parquet(f"{out}/index").withColumn("draw", F.xxhash64(F.lit(seed), "part", "record"))
    return fetch(drawn.repartitionByRange(tasks, "draw").sortWithinPartitions("draw").drop("draw"), out)
