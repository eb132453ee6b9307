"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints within k bits share at least 8 - k of their 8 bytes,
position by position. The index therefore keeps posting lists under several
bytes at fixed positions, chosen so that any 8 - k shared positions include
one whole key. Fingerprints that meet in a list have their shared positional
bytes counted; those that reach the guaranteed minimum are verified bit by
bit. Equal fingerprints are one entry of the index, however many documents
have them, and a list gives links that connect its members, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.llm.components import connected_components
from hubcast.llm.shared import free_name, in_blocks, read_whole, staged, with_row_key

HASH_SEED = 42
#: Bytes of a posting list's key: lists shrink 256-fold with each byte more.
KEY_BYTES = 3
#: Fingerprints of one posting list that a task compares at once; longer lists are cut into blocks.
MOST_ROWS = 100_000
LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a whole text: each bit is the majority over its word shingles.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles
    count each time. A text of fewer words is one shingle; a null text or one
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle, len(words))
    joined = b" ".join(words)
    starts = np.zeros(len(words), np.int64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts[1:] = ends[:-1] + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist())),
                         np.uint64, len(words) - n + 1)
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """Bits set in more than half of ``hashes``, added up in eight byte lanes at a time."""
    full = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    full[:len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)  # bit within a byte, byte
    for bit in range(8):
        lanes = ((full >> np.uint64(bit)) & LOW_BITS).reshape(-1, 255).sum(axis=1)
        counts[bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * counts > len(hashes)).T.reshape(-1)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and ``fingerprint`` (the 64 bits as a bigint) of each row."""
    source = docs.select(*keep, F.col(text).alias(free_name(keep, "text")))
    out = source.select(*keep, F.lit(0).cast("bigint").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(len(keep))]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], bits],
                                             names=[*keep, "fingerprint"])

    return source.mapInArrow(run, out)


def key_masks(max_bits: int) -> list[int]:
    """Bit masks of the index keys: any ``8 - max_bits`` positions include one key's."""
    shared = 8 - max_bits
    if shared < 1:
        raise ValueError("max_bits must be at most 7: beyond that no shared byte is guaranteed")
    keys = list(combinations(range(8), min(shared, KEY_BYTES)))
    left = {frozenset(c) for c in combinations(range(8), shared)}
    chosen = []
    while left:
        best = max(keys, key=lambda k: sum(c.issuperset(k) for c in left))
        chosen.append(sum(0xFF << 8 * i for i in best))
        left = {c for c in left if not c.issuperset(best)}
    return chosen


def within(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and differ in at most ``max_bits`` bits."""
    differ = left ^ right
    spread = differ | (differ >> np.uint64(4))
    spread |= spread >> np.uint64(2)
    spread |= spread >> np.uint64(1)
    shared = 8 - np.bitwise_count(spread & LOW_BITS).astype(np.int8)
    return (shared >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)


def spanning_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each point to the first one of its component, for one posting list.

    Components are walked from member to member: what has been reached is not
    compared again, so a dense list costs little more than its length.
    """
    ends, roots, rest = [], [], points
    while len(rest) > 1:
        root, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            step = max(1, (1 << 20) // len(rest))
            near = within(reached[:step, None], rest[None, :], max_bits).any(axis=0)
            ends.append(rest[near])
            roots.append(np.full(near.sum(), root))
            reached, rest = np.concatenate([reached[step:], rest[near]]), rest[~near]
    if not ends:
        return points[:0], points[:0]
    return np.concatenate(ends), np.concatenate(roots)


def near_links(points: DataFrame, max_bits: int, most: int = MOST_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    A posting list of over ``most`` fingerprints is cut into blocks, and each
    pair of its blocks is compared as a list of its own.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in key_masks(max_bits)]
    lists = points.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("key", "value"))
    group = ["key", "value", "left", "right"]
    ordered = (in_blocks(lists, ["key", "value"], "fingerprint", most).select(*group, "fingerprint")
               .repartition(*group).sortWithinPartitions(*group))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((len(group) + 1, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            rows = np.concatenate([rest, rows], axis=1)
            new = np.flatnonzero((np.diff(rows[:-1]) != 0).any(axis=0)) + 1
            if len(new):  # the last list may go on in the next batch
                yield links_of(rows[-1, :new[-1]], new[:-1])
                rest = rows[:, new[-1]:]
            else:
                rest = rows
        yield links_of(rest[-1], np.zeros(0, np.int64))

    def links_of(values: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        values = values.view(np.uint64)
        bounds = np.concatenate([[0], starts, [len(values)]]).astype(np.int64)
        size = np.diff(bounds)
        first = bounds[:-1][size == 2]
        a, b = values[first], values[first + 1]
        near = within(a, b, max_bits)
        found = [(a[near], b[near])]
        found += [spanning_links(values[i:i + n], max_bits)
                  for i, n in zip(bounds[:-1][size > 2].tolist(), size[size > 2].tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], names=["a", "b"])

    return ordered.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(prints: DataFrame, max_bits: int = 4, order: str = "doc_id",
                    most: int = MOST_ROWS) -> DataFrame:
    """Add ``component_id``: the smallest ``order`` value reachable over near fingerprints.

    ``prints`` comes from ``fingerprints`` and should be stored, since it is
    read more than once. Every row is returned; a group whose ``order`` values
    are all null has a null ``component_id``.
    """
    points = staged(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprints")
    linked = connected_components(near_links(points, max_bits, most), "a", "b")
    placed = (points.join(linked, points["fingerprint"] == linked["node"], "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(*prints.columns, "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest ``doc_id`` stays.

    Of rows that share that id (or have none) exactly one stays. Columns and
    texts are unchanged.
    """
    row = free_name(docs.columns, "row_key")
    keyed = with_row_key(docs, row)
    prints = staged(fingerprints(
        keyed.select(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id",
                              F.col(row).alias("place")).alias("rank"), "text"),
        shingle, keep=("rank",)), "fingerprints")
    kept = (near_duplicates(prints, max_bits, "rank").where(F.col("rank") == F.col("component_id"))
            .select(F.col("rank.place").alias(row)))
    return keyed.join(kept, row, "left_semi").select(*docs.columns)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document.

    Shingles of four words, groups linked at four differing bits or fewer.
    """
    prints = staged(fingerprints(read_whole(spark, root, "documents")), "fingerprints")
    return near_duplicates(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
