"""Document quality by supervised subword embeddings.

Every word, character n-gram and word repetition has a learned vector. A
document is the average of its vectors, and a softmax over two classes gives
its score. The model is fitted by stochastic gradient descent on a bounded
sample of labelled documents and then scores every text as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hubcast.llm.shared import free_name, position, read_whole
from hubcast.llm.subwords import BUCKETS, Words, fold, grams_of, sums, word_scores, words_of

#: Labelled documents of each class that a model is fitted on at most.
SAMPLE_PER_CLASS = 1500
#: One more vector stands for "this word repeats the one before it".
REPEAT = BUCKETS
DIMENSIONS = 8


def repeats(words: Words) -> np.ndarray:
    """Which word occurrences equal the one before them in the same text."""
    same = np.zeros(len(words.codes), bool)
    same[1:] = words.codes[1:] == words.codes[:-1]
    first = words.starts[:-1]
    same[first[first < len(same)]] = False
    return same


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Up to ``per_class`` labelled documents of each class: ``text`` and ``label``.

    Documents are drawn by a hash of their id, so reruns fit the same model.
    Ids with contradictory labels are left out, repeated ones count once.
    """
    known = (labels.where(usable & F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.min(label).alias("label"), F.max(label).alias("other"))
             .where("label = other").select("doc_id", "label"))
    drawn = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for c in (0, 1)]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))
    return docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "label", "text")


def features(sample: DataFrame) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, gram buckets and their shares for each sampled document.

    Texts are reduced to grams where they lie; what reaches the driver is
    bounded by the sample size and the number of buckets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column("text"))
            buckets, owner = grams_of(words.distinct)
            order = np.argsort(owner, kind="stable")
            buckets, size = buckets[order], np.bincount(owner, minlength=len(words.distinct))
            begin = np.cumsum(size) - size
            same = repeats(words)
            keys, shares = [], []
            for a, b in zip(words.starts[:-1], words.starts[1:]):
                codes, times = np.unique(words.codes[a:b], return_counts=True)
                grams = [buckets[begin[c]:begin[c] + size[c]] for c in codes]
                twice = size[words.codes[a:b][same[a:b]]].sum()
                found, back = np.unique(np.concatenate([*grams, [REPEAT]]).astype(np.int32),
                                        return_inverse=True)
                total = np.bincount(back, np.concatenate([np.repeat(times, size[codes]), [twice]]))
                keys.append(found.tobytes())
                shares.append((total / max(1, total.sum())).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.int32()),
                 pa.array(keys, pa.binary()), pa.array(shares, pa.binary())],
                names=["doc_id", "label", "keys", "shares"])

    rows = (sample.mapInArrow(run, "doc_id bigint, label int, keys binary, shares binary")
            .toPandas().sort_values(["doc_id", "keys"]))
    return [(y, np.frombuffer(k, np.int32), np.frombuffer(s, np.float32))
            for y, k, s in zip(rows["label"], rows["keys"], rows["shares"])]


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 12, rate: float = 2.0,
          seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit the vectors and the output layer; return each gram's weight for class 1 and the bias.

    The softmax sees a document only through the average of its vectors, so
    vector times output row is all that scoring needs. Classes count equally.
    With fewer than two classes the model has no opinion beyond the one seen.
    """
    count = np.bincount([y for y, _, _ in rows], minlength=2)
    if not count.all():
        return np.zeros(BUCKETS + 1, np.float32), float(np.sign(count[1] - count[0]) * 3)
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1, 1, (BUCKETS + 1, DIMENSIONS)) / DIMENSIONS
    output, bias = draw.normal(0, 0.5, (2, DIMENSIONS)), np.zeros(2)
    weight = len(rows) / (2 * count)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(len(rows)):
            label, keys, shares = rows[i]
            mean = shares @ vectors[keys]
            scores = output @ mean + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            wrong *= min(4.0, weight[label]) * step
            # a gram's gradient is scaled by its share; rare grams take larger steps
            vectors[keys] -= np.sqrt(shares)[:, None] * (wrong @ output)
            output -= 0.1 * np.outer(wrong, mean)
            bias -= 0.1 * wrong
    return (vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0])


def score(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "score") -> DataFrame:
    """Add the probability of class 1 for each whole ``text``; a text without words gets the prior.

    The new column stands last; its name gets underscores while another column has it.
    """
    spark, (weights, bias) = docs.sparkSession, model
    shipped = spark.sparkContext.broadcast(weights)
    text = position(docs, "text")
    out = docs.select("*", F.lit(0.0).alias(free_name(docs.columns, name))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shipped.value
        for batch in batches:
            words = words_of(batch.column(text))
            each, size = word_scores(words.distinct, weights)
            again = repeats(words) * size[words.codes]
            total = sums(each[words.codes] + again * weights[REPEAT], words.starts)
            grams = sums(size[words.codes] + again, words.starts)
            logit = total / np.maximum(grams, 1) + bias
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(logit, -60, 60))))],
                names=out.names)

    return docs.mapInArrow(run, out)


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> tuple[np.ndarray, float]:
    """The quality model from the labels that ``usable`` admits."""
    return train(features(labelled_sample(docs, labels, "quality", usable)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below 0.5; the held-out labels stay unused."""
    rated = free_name(docs.columns, "score")
    scored = score(docs, fit(docs, labels, fold("doc_id", 3) != 1), rated)
    return scored.where(F.col(rated) >= 0.5).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out third."""
    docs = read_whole(spark, root, "documents").select("doc_id", "text")
    model = fit(docs, read_whole(spark, root, "labels"), fold("doc_id", 3) != 1)
    return score(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
