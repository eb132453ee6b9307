"""Toxicity from positive and unlabelled documents.

Confirmed toxic documents are known, the rest of the corpus is a mixture. The
classifier minimises the non-negative risk of Kiryo et al. ("Positive-Unlabeled
Learning with Non-Negative Risk Estimator", 2017): the unlabelled loss is
corrected by the share of toxic documents (the class prior), and steps that
would drive the corrected part below zero are reversed.

All unlabelled documents are learned from, in parts whose models are averaged
(Zhang et al., "Communication-Efficient Algorithms for Statistical
Optimization", 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hubcast.llm.shared import free_name, position, read_whole, staged
from hubcast.llm.subwords import BUCKETS, WORDS_AT_ONCE, Words, fold, grams_of, once_each, sums, word_scores, words_of

#: Confirmed toxic documents that a model is fitted on at most.
TOXIC_SAMPLE = 3000
#: Unlabelled documents that one task learns from. There are as many tasks as it takes.
SHARD = 20_000
#: An n-gram is a feature if its share of toxic documents exceeds that of all by so many
#: standard errors, and that of clean ones so many times.
CERTAINTY, CONTRAST = 2.5, 4
#: Class prior used when no clean document is labelled to estimate it from.
DEFAULT_PRIOR = 0.1
#: Weights are added up as whole multiples of this, so that their order does not matter.
GRAIN = 2.0 ** -32


class Rows(NamedTuple):
    """Documents as sparse rows: entry i puts ``value[i]`` into ``column[i]`` of row ``owner[i]``.

    ``weight`` says how many documents each row stands for.
    """

    owner: np.ndarray
    column: np.ndarray
    value: np.ndarray
    weight: np.ndarray


def learning_rows(docs: DataFrame, labels: DataFrame, usable: Column) -> tuple[DataFrame, float]:
    """All usable documents, ``toxic`` where they are confirmed as such, and the class prior.

    Every document is part of the unlabelled mixture, whatever its label says.
    The prior is the toxic share of usable labels.
    """
    known = (labels.where(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic")))
    share = known.agg(F.avg("toxic")).first()[0]
    confirmed = (known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TOXIC_SAMPLE)
                 .select("doc_id", F.lit(True).alias("toxic")))
    rows = docs.where(usable).select("doc_id", "text").join(F.broadcast(confirmed), "doc_id", "left")
    prior = share if share and 0 < share < 1 else DEFAULT_PRIOR
    return rows.select("doc_id", F.coalesce("toxic", F.lit(False)).alias("toxic"), "text"), prior


def lowered_words(texts: pa.Array) -> Words:
    """The distinct lower-case words of each text: neither shouting nor repetition adds weight."""
    return once_each(words_of(pc.utf8_lower(texts)))


def word_grams(words: pa.Array, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """n-gram buckets word by word, where each word's begin, and how many it has.

    With ``kept``, buckets are replaced by their entry there, and left out where that is negative.
    """
    found, owners = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), WORDS_AT_ONCE):
        buckets, owner = grams_of(words[at:at + WORDS_AT_ONCE])
        if kept is not None:
            buckets = kept[buckets]
            buckets, owner = buckets[buckets >= 0], owner[buckets >= 0]
        order = np.argsort(owner, kind="stable")
        found.append(buckets[order].astype(np.int32))
        owners.append(owner[order] + at)
    size = np.bincount(np.concatenate(owners), minlength=len(words))
    return np.concatenate(found), np.cumsum(size) - size, size


def holders(rows: DataFrame) -> np.ndarray:
    """How many of all and of the toxic documents hold each n-gram; the last column counts the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, last = np.zeros((2, BUCKETS + 1), np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            words = lowered_words(batch.column("text"))
            grams, begin, size = word_grams(words.distinct)
            for toxic, a, b in zip(batch.column("toxic").to_pylist(), words.starts[:-1], words.starts[1:]):
                held = np.concatenate([grams[:0], *(grams[begin[c]:begin[c] + size[c]] for c in words.codes[a:b])])
                last[held] = np.arange(len(held))
                held = held[last[held] == np.arange(len(held))]  # each n-gram once
                for part in having[:1 + toxic]:
                    part[held] += 1
                    part[-1] += 1
        toxic, bucket = np.nonzero(having)
        yield pa.RecordBatch.from_arrays(
            [pa.array(toxic.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(having[toxic, bucket])],
            names=["toxic", "bucket", "documents"])

    found = (rows.select("toxic", "text").mapInArrow(run, "toxic int, bucket int, documents bigint")
             .groupBy("toxic", "bucket").agg(F.sum("documents").alias("documents")).toArrow())
    having = np.zeros((2, BUCKETS + 1))
    having[found["toxic"].to_numpy(), found["bucket"].to_numpy()] = found["documents"].to_numpy()
    return having


def telling_grams(having: np.ndarray, prior: float) -> np.ndarray:
    """All n-grams that mark confirmed documents clearly, from the counts of ``holders``.

    How many clean documents hold an n-gram follows from its unlabelled share
    less what toxic documents contribute to that at the rate of the prior.
    """
    having, total = having[:, :-1], np.maximum(1, having[:, -1])
    mixed, positive = having / total[:, None]
    clean = np.maximum(0, (mixed - prior * positive) / (1 - prior)) + 1 / total[0]
    certainty = (positive - mixed) / np.sqrt(((having + 1) / total[:, None] ** 2).sum(axis=0))
    return np.flatnonzero((certainty > CERTAINTY) & (positive > CONTRAST * clean))


def features(rows: DataFrame, chosen: np.ndarray) -> DataFrame:
    """Which of the ``chosen`` n-grams each document holds (``places``), how often, and its number of words.

    Repeated rows count once. Documents that hold none are alike, so their words are not told apart.
    """
    column = np.full(BUCKETS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = lowered_words(batch.column("text"))
            grams, begin, size = word_grams(words.distinct, column)
            held = size[words.codes]
            owner = np.repeat(np.repeat(np.arange(batch.num_rows), np.diff(words.starts)), held)
            at = np.arange(held.sum()) + np.repeat(begin[words.codes] - np.cumsum(held) + held, held)
            found, counts = np.unique(owner * len(chosen) + grams[at], return_counts=True)
            owner, places = np.divmod(found, len(chosen))
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"),
                 pa.array(np.where(np.diff(cuts) > 0, np.diff(words.starts), 0)),
                 *[pa.array([x[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                   for x in (places, counts)]],
                names=["doc_id", "toxic", "words", "places", "counts"])

    return rows.mapInArrow(run, "doc_id bigint, toxic boolean, words bigint, places binary, counts binary").distinct()


def sparse(table: pa.Table, weight: np.ndarray) -> Rows:
    """The rows of ``features``, in an order of their own, with counts over ``root_length``."""
    order = pc.sort_indices(table, [(c, "ascending") for c in ("words", "places", "counts")])
    table, weight = table.take(order), weight[order.to_numpy()]
    places, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.int32) for c in ("places", "counts"))
    owner = np.repeat(np.arange(len(table)), pc.binary_length(table["places"]).to_numpy() // 4)
    return Rows(owner, places, counts / root_length(table["words"].to_numpy())[owner], weight)


def root_length(words: np.ndarray) -> np.ndarray:
    """What counts are divided by: the root of a document's distinct words, of 16 at least."""
    return np.sqrt(np.maximum(16, words))


def train(positive: Rows, mixed: Rows, width: int, prior: float, steps: int = 600, rate: float = 0.05) -> np.ndarray:
    """Weights of ``width`` columns and, last, the bias, by non-negative risk with Adam."""
    w, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)

    def part(rows: Rows, sign: float) -> tuple[float, np.ndarray]:
        """Mean logistic loss of calling ``rows`` toxic (1) or clean (-1), and its gradient."""
        share = rows.weight / rows.weight.sum()
        margin = sign * (np.bincount(rows.owner, w[rows.column] * rows.value, minlength=len(share)) + w[-1])
        pull = -sign * share / (1 + np.exp(np.clip(margin, -60, 60)))
        return float(np.logaddexp(0, -margin) @ share), np.append(
            np.bincount(rows.column, pull[rows.owner] * rows.value, minlength=width), pull.sum())

    for step in range(1, steps + 1):
        _, as_toxic = part(positive, 1)
        loss_p, p_clean = part(positive, -1)
        loss_u, u_clean = part(mixed, -1)
        clean = u_clean - prior * p_clean
        gradient = prior * as_toxic + clean if loss_u >= prior * loss_p else -clean
        gradient[:-1] += 1e-5 * w[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w


def fit(rows: DataFrame, prior: float, shard: int = SHARD) -> tuple[np.ndarray, float]:
    """Weights of all n-grams (mostly zero) and the bias.

    Every unlabelled document takes part. They are dealt at random into shards
    of about ``shard`` documents; each task minimises the risk of its own shard
    against all confirmed documents, and the model is the mean of theirs by
    number of documents. Without confirmed documents nothing is called toxic.
    """
    having = holders(rows)
    chosen, weights = telling_grams(having, prior), np.zeros(BUCKETS, np.float32)
    if not len(chosen) or not having[:, -1].all():
        return weights, float(np.log(prior / (1 - prior)))
    found = staged(features(rows, chosen), "toxicity")
    confirmed = (found.where("toxic").orderBy(F.xxhash64("doc_id"), *found.columns).limit(TOXIC_SAMPLE)
                 .select("words", "places", "counts").toArrow())
    positive, width = sparse(confirmed, np.ones(len(confirmed))), len(chosen)
    shards = int(np.ceil(having[0, -1] / shard))
    alike = (found.groupBy(F.pmod(F.xxhash64("doc_id", "words", "places", "counts"), F.lit(shards)).alias("shard"),
                           "words", "places", "counts").agg(F.count(F.lit(1)).alias("documents")))

    def learn(table: pa.Table) -> pa.Table:
        mixed = sparse(table, table["documents"].to_numpy())
        documents = int(mixed.weight.sum())
        model = np.rint(train(positive, mixed, width, prior) / GRAIN).astype(np.int64)
        return pa.table({"place": np.arange(width + 1), "total": pa.array([Decimal(int(x) * documents) for x in model], pa.decimal128(38, 0)),
                         "documents": np.full(width + 1, documents)})

    mean = (alike.groupBy("shard").applyInArrow(learn, "place bigint, total decimal(38,0), documents bigint")
            .groupBy("place").agg((F.sum("total") / F.sum("documents")).cast("double").alias("weight"))
            .orderBy("place").toArrow()["weight"].to_numpy() * GRAIN)
    weights[chosen] = mean[:-1]
    return weights, float(mean[-1])


def score(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "score") -> DataFrame:
    """Add the probability that each whole ``text`` is toxic; one without words gets the bias alone.

    The new column stands last; its name gets underscores while another column has it.
    """
    shipped, bias = docs.sparkSession.sparkContext.broadcast(model[0]), model[1]
    text = position(docs, "text")
    out = docs.select("*", F.lit(0.0).alias(free_name(docs.columns, name))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shipped.value
        for batch in batches:
            words = lowered_words(batch.column(text))
            each, _ = word_scores(words.distinct, weights)
            total = sums(each[words.codes], words.starts) / root_length(np.diff(words.starts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total + bias, -60, 60))))],
                names=out.names)

    return docs.mapInArrow(run, out)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from labels outside the held-out fifth."""
    docs = read_whole(spark, root, "documents").select("doc_id", "text")
    rows, prior = learning_rows(docs, read_whole(spark, root, "labels"), fold("doc_id", 5) != 0)
    return score(docs, fit(rows, prior)).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
