"""Packing tokenised documents into training sequences along a Hilbert curve.

Each document's hashed token counts are projected to a few dimensions, and its
place on a Hilbert curve through them becomes its sort key, so that documents
with similar contents come to lie together. Ranges of the curve are packed side
by side: documents follow one another without gaps and are cut where a sequence
is full. What a range has left at its end is cut at powers of two, lengths that
need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from math import erf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.llm.shared import read_whole, staged

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE = 2048
DIMENSIONS, BITS = 4, 8
HASHED = 256
#: Words whose ids a Python worker remembers; they take about 20 bytes each.
REMEMBERED = 1_000_000
#: Texts whose ids are held in memory together.
TEXTS_AT_ONCE = 1_000


class WordIds:
    """Token ids of texts, each distinct word tokenised once.

    The tokenizer's pieces never span white space, so a text's ids are those of
    its words in order. Words seen before are looked up in an Arrow table, which
    starts anew when it is full.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint16)
        self.bounds = np.zeros(1, np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct ``words`` stands in the table, after adding new ones."""
        if len(self.words) > REMEMBERED:
            self.forget()
        found = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        if len(new := words.filter(pa.array(found < 0))):
            found[found < 0] = len(self.words) + np.arange(len(new))
            ids, sizes = [self.ids], []
            for at in range(0, len(new), 10_000):
                coded = [e.ids for e in self.tokenizer.encode_batch_fast(
                    new[at:at + 10_000].to_pylist(), add_special_tokens=False)]
                sizes.append(np.fromiter(map(len, coded), np.int64, len(coded)))
                ids.append(np.fromiter(chain.from_iterable(coded), np.uint16, sizes[-1].sum()))
            self.words, self.ids = pa.concat_arrays([self.words, new]), np.concatenate(ids)
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes))])
        return found

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All ids of the texts, each closed by ``END_ID``, and where each text ends.

        Comes in stretches of ``TEXTS_AT_ONCE`` texts.
        """
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        places, codes = self.places(coded.dictionary), coded.indices.to_numpy()
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            words = bounds[at:at + TEXTS_AT_ONCE + 1]
            place = places[codes[words[0]:words[-1]]]
            begin, size = self.bounds[place], self.bounds[place + 1] - self.bounds[place]
            ends = np.concatenate([[0], np.cumsum(size)])
            flat = self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
            last = ends[words[1:] - words[0]]
            yield np.insert(flat, last, END_ID), last + np.arange(1, len(last) + 1)


@cache
def word_ids(path: str) -> WordIds:
    """One table of words for each Python worker and tokenizer."""
    return WordIds(path)


@cache
def projection() -> np.ndarray:
    """Random directions for the hashed token counts, the same in every task."""
    return np.random.default_rng(11).normal(size=(HASHED, DIMENSIONS))


def coordinates(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each document's cell along each dimension, from 0 to ``2 ** BITS - 1``."""
    hashed = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
    starts = np.concatenate([[0], ends[:-1]])
    counts = np.stack([np.bincount(hashed[a:b], minlength=HASHED) for a, b in zip(starts, ends)])
    flat = (counts / np.linalg.norm(counts, axis=1, keepdims=True)) @ projection()
    spread = 0.5 + 0.5 * np.vectorize(erf)(flat / np.sqrt(2))
    return np.minimum((spread * 2 ** BITS).astype(np.int64), 2 ** BITS - 1)


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of ``cells`` on the Hilbert curve through their grid.

    Skilling, "Programming the Hilbert curve" (2004): undo the rotations from
    the top bit down, Gray-decode, and interleave the bits.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def tokenised(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``curve`` (the Hilbert key) and ``ids`` (little-endian 16-bit) of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        for batch in batches:
            at = 0
            for ids, ends in table.encode(batch.column("text")):
                raw, bounds = ids.astype("<u2").tobytes(), np.concatenate([[0], ends]) * 2
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:at + len(ends)], pa.array(hilbert_key(coordinates(ids, ends))),
                     pa.array([raw[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["doc_id", "curve", "ids"])
                at += len(ends)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, curve bigint, ids binary")


class Pieces:
    """Stretches of documents that wait for a full sequence."""

    def __init__(self) -> None:
        self.doc = pa.array([], pa.int64())
        self.start = self.length = self.tokens = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16)

    def add(self, batch: pa.RecordBatch) -> None:
        ids = batch.column("ids")
        size = pc.binary_length(ids).to_numpy().astype(np.int64) // 2
        self.doc = pa.concat_arrays([self.doc, batch.column("doc_id")])
        self.start = np.concatenate([self.start, np.zeros(len(size), np.int64)])
        self.length, self.tokens = (np.concatenate([x, size]) for x in (self.length, self.tokens))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids.to_pylist()), "<u2")])

    def take(self, sizes: np.ndarray, sequence: int) -> pa.RecordBatch:
        """Remove the pieces of the next sequences, which have the given sizes."""
        ends, full = np.cumsum(self.length), np.cumsum(sizes)
        cuts = np.union1d(ends[ends < full[-1]], full)
        begin = np.concatenate([[0], cuts[:-1]])
        owner, place = np.searchsorted(ends, begin, "right"), np.searchsorted(full, begin, "right")
        raw = self.ids[:full[-1]].astype("<u4").tobytes()
        before = ends - self.length
        out = pa.RecordBatch.from_arrays([
            self.doc.take(pa.array(owner)), pa.array(self.start[owner] + begin - before[owner]),
            pa.array(cuts - begin), pa.array(self.tokens[owner]), pa.array(sequence + place),
            pa.array(begin - (full - sizes)[place]),
            pa.array([raw[4 * a:4 * b] for a, b in zip(begin, cuts)], pa.binary())],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        first = int(np.searchsorted(ends, full[-1], "right"))
        used = full[-1] - before[first] if first < len(ends) else 0
        self.doc, self.tokens, self.ids = self.doc[first:], self.tokens[first:], self.ids[full[-1]:]
        self.start, self.length = self.start[first:].copy(), self.length[first:].copy()
        self.start[:1] += used
        self.length[:1] -= used
        return out


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """Pieces of all documents, laid into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence
    and ``ids`` (little-endian, 32 bits each). A null or empty text is its end
    id alone. ``length`` must be a power of two; only the last sequences of a
    range are shorter, at smaller powers of two. Many copies of one document
    share a place on the curve and are spread over ranges by a second key.
    """
    stored = staged(tokenised(docs, tokenizer).withColumn("tie", F.xxhash64("doc_id", "ids")), "tokens")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["curve", "tie", "doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker may still hold the words that it tokenised; nothing here needs them.
        word_ids.cache_clear()
        pa.default_memory_pool().release_unused()
        waiting, sequence = Pieces(), TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                waiting.add(batch.slice(at, TEXTS_AT_ONCE))
                if full := len(waiting.ids) // length:
                    yield waiting.take(np.full(full, length), sequence)
                    sequence += full
        if left := len(waiting.ids):
            sizes = np.array([1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1])
            yield waiting.take(sizes, sequence)

    return (stored.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
            .select("doc_id", "ids").mapInArrow(
        run, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
             "sequence_id bigint, offset bigint, ids binary"))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_whole(spark, root, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
