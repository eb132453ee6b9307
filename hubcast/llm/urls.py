"""URL verdicts: stated rules first, gradient-boosted trees for the rest.

Rules name a domain and a path prefix. URLs that a rule fits are the labelled
examples; trees boosted on lexical features of these learn what blocked and
allowed addresses look like and judge every URL that no rule fits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hubcast.llm.shared import read_whole, staged

#: Labelled URLs that the trees are fitted on at most.
SAMPLE = 20_000
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_blocked", "suffix_seen"]


class Rule(NamedTuple):
    """``verdict`` for hosts at or below ``host`` whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, shape, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def ruled(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``host``, ``path``, and the longest fitting ``rule`` with its verdict in ``ruled``."""
    host, path = url_parts(F.col("url"))
    found = F.lit(None).cast("struct<rule:string,ruled:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("ruled"))
                       ).otherwise(found)
    return (pages.withColumns({"host": host, "path": path}).withColumn("found", found)
            .withColumns({"rule": F.col("found.rule"), "ruled": F.col("found.ruled")}).drop("found"))


def lexical(urls: DataFrame) -> DataFrame:
    """Add the lexical features that need the URL alone, and its ``suffix`` (the last label of the host)."""
    url = F.coalesce("url", F.lit(""))
    length = F.char_length(url)
    letters = F.split(url, "")
    entropy = -F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.when(
        c != "", (F.size(F.array_remove(letters, c)) - F.size(letters)) / -length
        * F.log2((F.size(letters) - F.size(F.array_remove(letters, c))) / length)).otherwise(0.0))
    return urls.withColumns({
        "length": length.cast("double"),
        "depth": F.regexp_count("path", F.lit("/")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def with_suffixes(urls: DataFrame, suffixes: DataFrame, blocked: float) -> DataFrame:
    """Add how often a suffix was blocked among labelled URLs, and how common it is.

    A suffix without labelled URLs gets the overall share ``blocked``.
    """
    return urls.join(suffixes, "suffix", "left").fillna({"suffix_blocked": blocked, "suffix_seen": 0.0})


def fit(labelled: DataFrame) -> tuple[GBTClassificationModel | None, DataFrame, float]:
    """Trees from URLs with a verdict in ``ruled``, the statistics of their suffixes and the blocked share.

    A URL counts once however often it is repeated. One half of the URLs gives
    the suffix statistics, the other trains the trees, so that a suffix does not
    give its own label away. Without examples of both verdicts there is no model.
    """
    known = staged(labelled.distinct().withColumns({
        "label": (F.col("ruled") == "block").cast("double"), "suffix": F.substring_index("host", ".", -1),
        "half": F.pmod(F.xxhash64(F.lit("half"), "url"), F.lit(2))}), "urls")
    blocked = known.agg(F.avg("label")).first()[0]
    if not blocked or blocked == 1:
        return None, known, 0.0
    suffixes = staged(known.where("half = 0").groupBy("suffix").agg(
        ((F.sum("label") + 1) / (F.count("label") + 2)).alias("suffix_blocked"),
        F.log1p(F.count("label")).alias("suffix_seen")), "suffixes")
    sample = lexical(known.where("half = 1").orderBy(F.xxhash64("url"), "url").limit(SAMPLE))
    training = staged(_assembled(with_suffixes(sample, suffixes, blocked))
                      .select("features", "label").coalesce(1), "urls")
    if training.select("label").distinct().count() < 2:
        return None, suffixes, blocked
    return GBTClassifier(maxIter=10, maxDepth=4, seed=3).fit(training), suffixes, blocked


def _assembled(urls: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls)


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row's ``url``.

    The rule's verdict holds where one fits, else that of the trees, which is
    ``allow`` when the rules gave no examples of both kinds.
    """
    known = ruled(pages.select("page_id", "url"), rules)
    model, suffixes, blocked = fit(known.where("ruled is not null").select("url", "host", "path", "ruled"))
    if model is None:
        judged, own = known, F.lit("allow")
    else:
        judged = model.transform(_assembled(with_suffixes(lexical(known), suffixes, blocked)))
        own = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(read_whole(spark, root, "pages"))
