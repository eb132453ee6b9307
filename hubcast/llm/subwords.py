"""Words and hashed character n-grams of text batches, for the document classifiers.

Both classifiers are linear in the n-grams of a document, so a word adds the
same amount wherever it stands. A batch is therefore cut into words once, each
distinct word is scored once, and the documents add up their words' scores.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F

#: n-grams are hashed into 2 to this power buckets.
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
#: Lengths of the character n-grams; a word's own hash is added to them.
GRAMS = (3, 4, 5)
#: Distinct words whose n-grams are held in memory together.
WORDS_AT_ONCE = 40_000
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Word occurrences of a batch: text i has codes[starts[i]:starts[i + 1]]."""

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """Cut texts at ASCII white space. Null and empty texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    flat = lists.flatten()
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, starts - starts[0])


def once_each(words: Words) -> Words:
    """The same texts with each distinct word of a text kept once."""
    texts = len(words.starts) - 1
    owner = np.repeat(np.arange(texts), np.diff(words.starts))
    found = np.unique(owner * len(words.distinct) + words.codes)
    owner, codes = np.divmod(found, max(1, len(words.distinct)))
    return Words(codes, words.distinct, np.searchsorted(owner, np.arange(texts + 1)))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``starts``, 0 for an empty stretch."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def grams_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of ``words`` and, for each, the index of its word.

    Words are marked with ``<`` and ``>``, so that a beginning differs from a
    middle. The whole word counts as one more gram.
    """
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marked = pc.binary_join_element_wise("<", words, ">", "")
    size = pc.utf8_length(marked).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le", "surrogatepass"),
                            np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(size)), size)
    ends = np.cumsum(size)
    left = ends[word] - np.arange(len(letters))  # letters from here to the word's end
    place = (size[word] - left).astype(np.uint64)
    mixed = (letters + SPREAD * (place + np.uint64(1))) * np.uint64(0xC2B2AE3D27D4EB4F)
    whole = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), ends - size)
    buckets, owners = [_bucket(whole)], [np.arange(len(size))]
    rolled = letters.copy()
    for n in range(2, max(GRAMS) + 1):
        rolled = rolled[:-1] * np.uint64(0x100000001B3) + letters[n - 1:]
        if n in GRAMS:
            inside = left[:len(rolled)] >= n
            buckets.append(_bucket(rolled[inside] + np.uint64(n)))
            owners.append(word[:len(rolled)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def word_scores(words: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed weights and number of the n-grams of each word, a bounded number of words at a time."""
    total, size = np.zeros(len(words)), np.zeros(len(words))
    for at in range(0, len(words), WORDS_AT_ONCE):
        part = words[at:at + WORDS_AT_ONCE]
        buckets, owner = grams_of(part)
        total[at:at + len(part)] = np.bincount(owner, weights[buckets], minlength=len(part))
        size[at:at + len(part)] = np.bincount(owner, minlength=len(part))
    return total, size


def _bucket(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * SPREAD
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
