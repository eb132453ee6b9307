"""Mixing document sources to target weights by pivotal dependent rounding.

Each source gets a target number of words. A document's expected number of
copies is its source's target over its size, rarely a whole number. Pivotal
rounding pairs two documents with open fractions and moves words from one to
the other, in a random direction that keeps both expectations, until one of
them is settled at a whole copy or none. The words of the pair stay the same,
so a source ends within part of one document of its target. Small groups settle
all but one document each; what is left open meets in the next level of a tree.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hubcast.llm.shared import free_name, placed, read_whole, staged, with_row_key
from hubcast.operators.ordering import number_rows

#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix over words of all documents, and the most copies of a document.
MIX_SHARE = 1.5
MOST_COPIES = 2
#: Documents, or open documents of the level below, that meet in one group of the tree.
FAN_IN = 32
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per ``source`` with ``source_size``, ``target`` and its number of ``documents``.

    Sources are weighted in code-point order, the missing one last. A source
    takes at most ``MOST_COPIES`` times its size; what it cannot take is shared
    again among the others by weight. Each pass is one aggregate over the
    sources, and the level at which words are shared only rises.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("documents"))
    ranked = staged(number_rows(sources, [F.col("source").isNull(), F.col("source")], "place"), "sources")
    turn = F.lit(len(WEIGHTS))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("place") - 1) % turn + 1).cast("int"))
    most = F.col("source_size") * MOST_COPIES
    level = 0.0
    while True:
        full = weight * level > most
        words, taken, open_weight = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, weight))).first()
        if not words or not open_weight:
            break
        risen = (MIX_SHARE * words - (taken or 0)) / open_weight
        if risen <= level:
            break
        level = risen
    return ranked.select("source", "source_size", "documents",
                         F.least(weight * F.lit(level), most.cast("double")).alias("target"))


def _settle(state: Column, other: Column) -> Column:
    """One pivotal step between the open document of ``state`` and ``other``."""
    one = state["open"]
    up = F.least((1 - one["part"]) * one["size"], other["part"] * other["size"])
    down = F.least(one["part"] * one["size"], (1 - other["part"]) * other["size"])
    draw = F.pmod(F.xxhash64(one["seed"], other["seed"]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    rises = draw * (up + down) < down

    def at(document: Column, part: Column) -> Column:
        return F.struct(document["size"].alias("size"), document["seed"].alias("seed"),
                        part.cast("double").alias("part"), document["row"].alias("row"))

    def result(settled: Column, left: Column) -> Column:
        return F.struct(left.alias("open"), F.concat(state["done"], F.array(settled)).alias("done"))

    one_full = up == (1 - one["part"]) * one["size"]
    one_empty = down == one["part"] * one["size"]
    return (F.when(rises & one_full, result(at(one, F.lit(1)), at(other, other["part"] - up / other["size"])))
            .when(rises, result(at(other, F.lit(0)), at(one, one["part"] + up / one["size"])))
            .when(one_empty, result(at(one, F.lit(0)), at(other, other["part"] + down / other["size"])))
            .otherwise(result(at(other, F.lit(1)), at(one, one["part"] - down / one["size"]))))


def seeds_apart(rows: DataFrame) -> DataFrame:
    """Give repeated rows, which share a ``seed``, one seed each, by their number among their like."""
    repeated = staged(rows.groupBy("seed").count().where("count > 1").select("seed"), "repeated")
    if repeated.isEmpty():
        return rows
    numbered = placed(rows.join(repeated, "seed", "left_semi"), "seed", ["row"], "copies")
    return staged(rows.join(repeated, "seed", "left_anti").unionByName(
        numbered.withColumn("seed", F.xxhash64("seed", "place")).select(*rows.columns)), "seeds")


def mixed_copies(docs: DataFrame, row: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """How many copies of each row the mix takes.

    Returns ``carry``, ``row``, ``size`` (words), ``source_size``, ``target``
    and ``copies``, one row for each of ``docs``. Draws depend on the ids,
    sources and texts of the rows, not on where they are stored, so reruns
    agree. Texts without words are taken as
    often as every document of their source is at least.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = seeds_apart(staged(docs.select("source", size.alias("size"), F.struct(
        *[F.col(c) for c in carry], row.alias("row")).alias("row"),
        F.xxhash64("doc_id", "source", "text").alias("seed")), "sizes"))
    sources = source_targets(sized).withColumnRenamed("source", "of")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(share)
    groups = F.ceil(F.col("documents") / FAN_IN)
    shared = staged(
        sized.join(sources, sized["source"].eqNullSafe(sources["of"]))
        .select("source", "source_size", "target", whole.alias("whole"),
                F.pmod(F.col("seed"), groups).alias("node"), groups.alias("nodes"),
                F.struct("size", "seed", (share - whole).alias("part"), "row").alias("document")), "shares")
    about = ["source", "source_size", "target", "whole"]
    is_open = (F.col("document.size") > 0) & (F.col("document.part") > 0)
    settled = [shared.where(~is_open).select(*about, F.struct(
        "document.size", "document.seed", F.lit(0.0).alias("part"), "document.row").alias("document"))]
    level, nodes = shared.where(is_open), shared.agg(F.max("nodes")).first()[0] or 0
    while nodes:
        # largest first: the document left open at the end is then likely a small one
        members = F.sort_array(F.collect_list("document"), asc=False)
        gathered = level.groupBy(*about, "node").agg(members.alias("members"))
        start = F.struct(F.element_at("members", 1).alias("open"),
                         F.slice("members", 1, 0).alias("done"))
        rest = F.slice("members", F.lit(2), F.size("members"))
        folded = staged(gathered.select(*about, "node", F.aggregate(rest, start, _settle).alias("state")), "mix")
        settled.append(folded.select(*about, F.explode("state.done").alias("document")))
        level = folded.select(*about, F.floor(F.col("node") / FAN_IN).alias("node"),
                              F.col("state.open").alias("document"))
        nodes = -(-nodes // FAN_IN) if nodes > 1 else 0
    settled.append(level.select(*about, F.col("document").withField("part", F.round("document.part"))
                                .alias("document")))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("document.row.*", "document.size", "source_size", "target",
                      (F.col("whole") + F.col("document.part")).cast("bigint").alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, kept or repeated."""
    row = free_name(docs.columns, "row_key")
    copy = free_name(docs.columns, "copy")
    keyed = with_row_key(docs, row)
    taken = (mixed_copies(keyed, F.col(row)).where("copies > 0")
             .select(F.col("row").alias(row), F.col("copies").cast("int").alias(copy)))
    return (keyed.join(taken, row).withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(copy))))
            .select(*docs.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, its source's size and target, and the words the mix takes of it."""
    docs = with_row_key(read_whole(spark, root, "documents").select("doc_id", "source", "text"), "place")
    return mixed_copies(docs, F.col("place"), ("doc_id",)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
