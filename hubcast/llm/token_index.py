"""Token ids of a corpus in wavelet matrices, one compressed file for each shard.

A wavelet matrix (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015) keeps
a sequence as one row of bits for each binary digit of its ids, top digit first;
after each digit the ids with a 0 move before those with a 1. With a running
count of ones it reads any stretch, counts an id and finds all its places
without decoding the rest.

A shard file is a Parquet file of one row, which any reader of Parquet can open:

- ``part``, ``shard``: the shard's place in the order of the corpus
- ``before``, ``size``: tokens of the same part before the shard, and its own
- ``doc_ids``, ``ends``: its documents, and where each ends in the shard
- ``planes``: the bits of each digit, little end first, filled up to whole blocks
- ``ones``: for each digit, the ones before each block of 512 bits (32-bit integers)
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hubcast.llm.packing import default_tokenizer, word_ids
from hubcast.llm.shared import read_whole, shared_folder

#: A shard is closed once it holds so many tokens; a document is never cut.
SHARD = 1 << 22
#: Bits that share one entry of the running count.
BLOCK = 512
#: Places looked up together.
AT_ONCE = 1 << 14
FILE = ("part int, shard int, before bigint, size bigint, doc_ids array<bigint>, ends array<bigint>, "
        "planes array<binary>, ones array<binary>")


def bits_of(plane: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(plane, np.uint8), count=size, bitorder="little").view(bool)


class WaveletMatrix(NamedTuple):
    """``size`` ids as bit planes with running counts of ones; the last count is the total."""

    size: int
    planes: list[bytes]
    ones: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ones = [], []
        for digit in reversed(range(int(ids.max(initial=1)).bit_length())):
            bit = (ids >> digit & 1).astype(bool)
            packed = np.zeros((len(ids) // BLOCK + 1) * BLOCK // 8, np.uint8)
            packed[:-(-len(ids) // 8)] = np.packbits(bit, bitorder="little")
            planes.append(packed.tobytes())
            counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1)
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32))
            ids = np.concatenate([np.compress(~bit, ids), np.compress(bit, ids)])
        return cls(len(ids), planes, ones)

    def decode(self) -> np.ndarray:
        """All ids in order: from the last digit up, each row of bits puts the ids back in place."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for digit, plane in enumerate(reversed(self.planes)):
            bit, back = bits_of(plane, self.size), np.empty_like(ids)
            zeros = np.flatnonzero(~bit)
            back[zeros], back[np.flatnonzero(bit)] = ids[:len(zeros)], ids[len(zeros):] | kind(1 << digit)
            ids = back
        return ids

    def rank(self, level: int, places: np.ndarray) -> np.ndarray:
        """Ones before each of ``places``."""
        block, inside = np.divmod(places, BLOCK)
        held = np.unpackbits(self.blocks(level)[block], axis=1, bitorder="little")
        return self.ones[level][block] + (held * (np.arange(BLOCK) < inside[:, None])).sum(axis=1, dtype=np.int64)

    def select(self, level: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Places of the zeros or ones with the given ``numbers``, counted from 0."""
        counts = self.ones[level].astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * BLOCK - counts
        block = np.searchsorted(counts, numbers, "right") - 1
        held = np.unpackbits(self.blocks(level)[block], axis=1, bitorder="little") == bit
        left = numbers - counts[block]
        return block * BLOCK + (held.cumsum(axis=1) > left[:, None]).argmax(axis=1)

    def blocks(self, level: int) -> np.ndarray:
        return np.frombuffer(self.planes[level], np.uint8).reshape(-1, BLOCK // 8)

    def zeros(self, level: int) -> int:
        return self.size - int(self.ones[level][-1])

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at ``places``."""
        ids, at = np.zeros(len(places), np.int64), np.asarray(places, np.int64)
        for level in range(len(self.planes)):
            before = self.rank(level, at)
            bit = self.blocks(level)[at // BLOCK, at % BLOCK // 8] >> (at % 8) & 1
            ids = ids << 1 | bit
            at = np.where(bit == 1, self.zeros(level) + before, at - before)
        return ids

    def span(self, token: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` lie after the last digit; the length is their count."""
        low, high = 0, self.size if 0 <= token < 1 << len(self.planes) else 0
        for level in range(len(self.planes)):
            before = self.rank(level, np.array([low, high]))
            if token >> len(self.planes) - 1 - level & 1:
                low, high = (int(x) for x in self.zeros(level) + before)
            else:
                low, high = int(low - before[0]), int(high - before[1])
        return low, high

    def occurrences(self, token: int) -> Iterator[np.ndarray]:
        """All places of ``token`` in ascending order, a bounded number at a time."""
        low, high = self.span(token)
        for first in range(low, high, AT_ONCE):
            at = np.arange(first, min(high, first + AT_ONCE))
            for level in reversed(range(len(self.planes))):
                bit = token >> len(self.planes) - 1 - level & 1
                at = self.select(level, bit, at - bit * self.zeros(level))
            yield at


def write_index(docs: DataFrame, tokenizer: str, path: str, shard: int = SHARD) -> DataFrame:
    """Tokenise all ``docs`` in ascending order of ``doc_id`` into shard files below ``path``.

    Returns the stored table. A null or empty text is its end id alone; rows
    with a null ``doc_id`` come first, rows that share one follow one another.
    Other columns play no part. An empty table gives an empty index.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        ids, ends, docs_held, size = [], [], [], 0

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids))
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": number, "before": before, "size": size,
                "doc_ids": pa.concat_arrays(docs_held), "ends": np.concatenate(ends),
                "planes": matrix.planes, "ones": [x.astype("<u4").tobytes() for x in matrix.ones]}], schema)

        for batch in batches:
            at = 0
            for found, stops in word_ids(tokenizer).encode(batch.column("text")):
                done = 0
                while done < len(stops):
                    begin = stops[done - 1] if done else 0
                    last = min(len(stops), int(np.searchsorted(stops, begin + shard - size)) + 1)
                    ids.append(found[begin:stops[last - 1]])
                    ends.append(stops[done:last] - begin + size)
                    docs_held.append(batch.column("doc_id")[at + done:at + last])
                    done, size = last, int(ends[-1][-1])
                    if size >= shard:
                        yield closed()
                        number, before = number + 1, before + size
                        ids, ends, docs_held, size = [], [], [], 0
                at += len(stops)
        if size:
            yield closed()

    longs, binaries = pa.list_(pa.int64()), pa.list_(pa.binary())
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("size", pa.int64()),
                        ("doc_ids", longs), ("ends", longs), ("planes", binaries), ("ones", binaries)])
    (docs.select("doc_id", "text").repartitionByRange(ranges, *order).sortWithinPartitions(*order)
     .mapInArrow(run, FILE).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.schema(FILE).parquet(path)


def matrix_of(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["size"], row["planes"], [np.frombuffer(x, "<u4") for x in row["ones"]])


def read_documents(index: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` of every document.

    ``ids`` are little-endian and 32 bits wide.
    """
    parts = index.groupBy("part").agg(F.sum("size").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    first = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("size", "planes", "ones", "before", "first")}
                doc_ids, ends = (batch.column(name)[i].values for name in ("doc_ids", "ends"))
                ends = ends.to_numpy()
                starts, raw = np.concatenate([[0], ends[:-1]]), matrix_of(row).decode().astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts + row["first"] + row["before"]), pa.array(ends - starts),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return index.join(F.broadcast(first), "part").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def count_tokens(index: DataFrame, tokens: list[int]) -> DataFrame:
    """``token`` and how often it ``occurs`` in the whole corpus, for each of ``tokens``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                spans = [matrix_of(row).span(token) for token in tokens]
                yield pa.RecordBatch.from_pydict({"token": tokens, "occurs": [b - a for a, b in spans]})

    return (index.select("size", "planes", "ones").mapInArrow(run, "token bigint, occurs bigint")
            .groupBy("token").agg(F.sum("occurs").alias("occurs")))


def find_token(index: DataFrame, token: int) -> DataFrame:
    """``doc_id`` and ``offset`` (tokens of the document before it) of every occurrence of ``token``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, ends = pa.array(row["doc_ids"], pa.int64()), np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                for places in matrix_of(row).occurrences(token):
                    owner = np.searchsorted(ends, places, "right")
                    yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(owner)), pa.array(places - starts[owner])],
                                                     names=["doc_id", "offset"])

    return index.select("size", "doc_ids", "ends", "planes", "ones").mapInArrow(run, "doc_id bigint, offset bigint")


def indexed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the token index of all documents, and where each lies in it with a checksum of its ids."""
    index = write_index(read_whole(spark, root, "documents"), default_tokenizer(), shared_folder(spark, "token-index"))
    return read_documents(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
