"""Secrets in document texts: known patterns and strings that look random.

Three patterns catch credentials by their form. Beyond them, every long run of
key characters is put through a battery of randomness tests for the encoding
it seems to use: uniformity, runs and serial correlation. What decides is how
seldom written text would consist of such letters in such order, set against
how often a random string would do as badly in the three tests together. The
first probability is smallest for long strings, so the false-discovery control
over a document's candidates weighs them by length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import erfc, exp, factorial, log, sqrt
from operator import ne
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.llm.shared import free_name, position, read_whole

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Length from which the tests tell random from written, padding included.
SHORTEST = 20
#: Runs of key characters of that length. ``=`` only pads the end: elsewhere it stands between a name and its value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}=*|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{14,19}=+(?![A-Za-z0-9+/_-])")
#: Ways to part a run in which a key is joined to other words: not at all, or at the signs its encoding lacks.
PARTS = tuple(map(re.compile, (r".+", r"[^_-]+", r"[^+/]+", r"[^+/_-]+")))
#: Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")
MARK = "[SECRET]"

#: Encodings, narrowest first: name, characters, and their classes for the runs test.
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("hex", "0123456789ABCDEF"),
    ("letters", "abcdefghijklmnopqrstuvwxyz"),
    ("letters", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base36", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base62", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
#: Partings whose log probabilities differ by no more than this are about as good.
CLOSE = 3.0
#: A random string fails one of the three tests this seldom.
TEST_LEVEL = 0.001
#: Share of false discoveries allowed among the strings reported in a document.
DISCOVERY_RATE = 0.001
#: How often written text and identifiers change between letters, digits and cases.
WRITTEN_CHANGES = 0.12
#: Percentages of a to z in written text (mean of English, French, German and Spanish).
LETTERS = (8.4, 1.6, 3.2, 4.5, 14.0, 1.4, 1.9, 3.0, 6.8, 0.4, 0.6, 4.5, 2.8, 7.6, 6.2, 1.9, 0.6, 6.7, 7.4, 6.8, 4.1,
           1.2, 1.1, 0.2, 0.8, 0.5)
#: Share of letters in names and abbreviations that follow no language.
ANY_LETTER = 0.15
#: How often a vowel follows a vowel, and a consonant, in written text.
VOWEL_AFTER = {True: 0.15, False: 0.55}


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def pattern_spans(text: str) -> list[Span]:
    """Spans of the three known forms, leftmost and without overlap within each kind."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [Span(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [Span(*m.span(), "hex") for m in HEX.finditer(text)]


def normal_tail(z: float) -> float:
    """Two-sided tail of the standard normal distribution."""
    return erfc(abs(z) / sqrt(2))


def combined(chances: list[float]) -> float:
    """One probability for several independent tests (Fisher's method)."""
    half = -sum(map(log, chances))
    return exp(-half) * sum(half ** k / factorial(k) for k in range(len(chances)))


def _class_of(letter: str) -> int:
    return 0 if letter.isdigit() else 1 if letter.isupper() else 2 if letter.islower() else 3


def _letter_costs() -> dict[tuple[bool | None, str], float]:
    """Negative log probability of each letter in written text, after a vowel, a consonant or neither."""
    share = {chr(97 + i): (1 - ANY_LETTER) * p / sum(LETTERS) + ANY_LETTER / 26 for i, p in enumerate(LETTERS)}
    vowels = sum(share[c] for c in "aeiou")
    costs = {(None, c): -log(p) for c, p in share.items()}
    for before, vowel in VOWEL_AFTER.items():
        for c, p in share.items():
            costs[before, c] = -log(p * (vowel / vowels if c in "aeiou" else (1 - vowel) / (1 - vowels)))
    return costs


LETTER_COSTS = _letter_costs()


def chance_of_written(body: str, kinds: list[int], size: int) -> float:
    """Bound on how often written text looks as random as ``body`` in an alphabet of ``size`` characters.

    It is the probability of the string as written text over that as a random
    one (Markov's inequality), times the number of ways in which it was read.
    Written text seldom changes between character classes, prefers some
    letters, and alternates between vowels and consonants.
    """
    cost, before, last = 0.0, None, None
    for letter, kind in zip(body.lower(), kinds):
        if last is not None:
            cost -= log(1 - WRITTEN_CHANGES if kind == last else WRITTEN_CHANGES / 3)
        if kind in (1, 2):
            cost += LETTER_COSTS[before, letter]
            before = letter in "aeiou"
        else:
            cost += log(10 if kind == 0 else 4)
            before = None
        last = kind
    return min(1.0, exp(len(body) * log(size) - cost) * len(ENCODINGS) * len(PARTS))


def randomness(value: str) -> float | None:
    """How much likelier written text would look like ``value`` than a random string; None if it is not random.

    The encoding is the narrowest whose characters cover the string (padding
    ``=`` aside). Under it, the string must pass at ``TEST_LEVEL``: chi-squared
    of the characters against a uniform alphabet, the number of runs of one
    character class, and the correlation of neighbouring characters. Together
    they give the chance that a random string fits its encoding no better.
    """
    body = value.rstrip("=")
    alphabet = next((a for _, a in ENCODINGS if set(body) <= set(a)), None)
    if alphabet is None or len(body) < 2:
        return None
    n, size = len(body), len(alphabet)
    kinds = [_class_of(c) for c in body]
    changes = sum(map(ne, kinds, kinds[1:]))
    written = chance_of_written(body, kinds, size)
    if written == 1:
        return None
    codes = np.array([alphabet.index(c) for c in body])
    counts = np.bincount(codes, minlength=size)
    squared = float(((counts - n / size) ** 2).sum() * size / n)
    # exact mean and variance of the statistic at this length, since cells are sparse
    spread = sqrt(2 * (size - 1) * (n - 1) / n)
    uneven = max(0.0, (squared - (size - 1)) / spread)

    classes = np.array([_class_of(c) for c in alphabet])
    share = np.bincount(classes) / size
    change = float(1 - (share ** 2).sum())
    runs = (changes - (n - 1) * change) / sqrt((n - 1) * change * (1 - change)) if change else 0.0

    centred = codes - codes.mean()
    power = float((centred ** 2).sum())
    serial = (float((centred[1:] * centred[:-1]).sum()) / power + 1 / n) * sqrt(n) if power else n
    chances = [normal_tail(uneven), normal_tail(runs), normal_tail(serial)]
    if min(chances) < TEST_LEVEL / 3:
        return None
    return min(1.0, written / combined(chances))


def tested_parts(text: str, start: int, end: int) -> list[tuple[Span, float]]:
    """The parts of a run of key characters with their probabilities, parted where they look most random.

    Of partings that are about as good, the one whose random parts hold most of
    the run is taken, so that no end of a key is left out.
    """
    ways = [([(Span(start, end, "random"), 1.0)], 0.0, 0)]
    for spans in dict.fromkeys(tuple(m.span() for m in p.finditer(text, start, end)) for p in PARTS):
        parts = [(Span(a, b, "random"), randomness(text[a:b])) for a, b in spans if b - a >= SHORTEST]
        if any(p is not None for _, p in parts):
            ways.append(([(s, 1.0 if p is None else p) for s, p in parts],
                         sum(log(max(p, 1e-300)) for _, p in parts if p is not None),
                         sum(s.end - s.start for s, p in parts if p is not None)))
    least = min(total for _, total, _ in ways)
    return max((w for w in ways if w[1] <= least + CLOSE), key=lambda w: (w[2], -w[1]))[0]


def random_spans(text: str) -> list[Span]:
    """Candidates that the tests call random, under weighted false-discovery control.

    Step-up over the document's candidates (Benjamini and Hochberg), each
    probability divided by its length's weight; weights average one.
    """
    tested = [t for m in CANDIDATE.finditer(text) if m.end() - m.start() >= SHORTEST
              for t in tested_parts(text, *m.span())]
    if not tested:
        return []
    found = [s for s, _ in tested]
    length = np.array([s.end - s.start for s in found], float)
    written = np.array([p for _, p in tested])
    weighted = written * length.mean() / length
    order = np.argsort(weighted, kind="stable")
    passed = np.flatnonzero(weighted[order] <= DISCOVERY_RATE * np.arange(1, len(found) + 1) / len(found))
    chosen = order[:passed[-1] + 1] if len(passed) else order[:0]
    return [found[i] for i in sorted(chosen) if written[i] < 1]


def secret_spans(text: str | None) -> list[Span]:
    """All secrets of a whole text in code points, by start and then kind. Null: none.

    Of a random string that spans of a known form cover in part, the rest is reported.
    """
    known = sorted(pattern_spans(text or ""), key=lambda s: (s.start, KINDS.index(s.kind)))
    starts, reach = [k.start for k in known], [0, *accumulate((k.end for k in known), max)]
    more = []
    for s in random_spans(text or ""):
        at = max(s.start, reach[bisect_left(starts, s.start)])
        for k in known[bisect_left(starts, s.start):bisect_left(starts, s.end)]:
            if k.start > at:
                more.append(Span(at, k.start, s.kind))
            at = max(at, k.end)
        if at < s.end:
            more.append(Span(at, s.end, s.kind))
    return sorted(known + more, key=lambda s: (s.start, KINDS.index(s.kind)))


def hide(text: str, spans: list[Span]) -> str:
    """``text`` with every stretch covered by spans replaced by one mark."""
    parts, at = [], 0
    for s in spans:
        if s.start >= at:
            parts += [text[at:s.start], MARK]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "spans",
                 hidden: str = "clean_text") -> DataFrame:
    """Add the spans of each row's secrets and the text with them hidden (null stays null).

    The new columns stand last; their names get underscores while other columns have them.
    """
    source = position(docs, text)
    spans = free_name(docs.columns, spans)
    hidden = free_name([*docs.columns, spans], hidden)
    kind = "array<struct<start:int,end:int,kind:string>>"
    out = docs.select("*", F.lit(None).cast(kind).alias(spans), F.lit(None).cast("string").alias(hidden)).schema
    shape = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(source).to_pylist()
            found = [secret_spans(t) for t in texts]
            clean = [hide(t, s) if s else t for t, s in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([[s._asdict() for s in x] for x in found], shape),
                 pa.array(clean, pa.string())], names=out.names)

    return docs.mapInArrow(run, out)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets hidden in ``text``; ``n_chars`` follows where a text changed."""
    spans, clean = free_name(docs.columns, "spans"), free_name(docs.columns, "clean_text")
    found = find_secrets(docs, spans=spans, hidden=clean)
    changed = {"text": F.col(clean)}
    if "n_chars" in docs.columns:
        length = F.char_length(clean).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size(spans) > 0, length).otherwise(F.col("n_chars"))
    return found.withColumns(changed).select(*docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the secrets found in every document."""
    found = find_secrets(read_whole(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
