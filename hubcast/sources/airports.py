"""The airport list: a headerless file of colon-separated lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hubcast.functions.parsing import parse_decimal, strict_int
from hubcast.operators.ordering import number_in_scan_order
from hubcast.schemas import AIRPORT_FIELDS


def _field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line; a missing or empty field is null."""
    v = F.get(parts, i)
    return F.when(v != "", v)


def parse_airport_line(line: Column) -> list[Column]:
    """The sixteen typed fields of one line, in file order.

    Integers take an optional sign and digits (leading zeros allowed), decimals
    a plain decimal number; other text in a numeric field becomes null. Text
    fields are kept exactly, 'N/A' and trailing blanks included. Fields past
    the sixteenth are ignored.
    """
    parts = F.split(line, ":", -1)
    cols = []
    for i, (name, dtype) in enumerate(AIRPORT_FIELDS):
        raw = _field(parts, i)
        if dtype.typeName() == "integer":
            cols.append(strict_int(raw).alias(name))
        elif dtype.typeName() == "double":
            cols.append(parse_decimal(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return cols


def read_airport_lines(lines: DataFrame) -> DataFrame:
    """Lines ``(line_no, line)`` to ``line_no`` and the sixteen typed fields."""
    return lines.select("line_no", *parse_airport_line(F.col("line")))


def read_airport_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport list straight from a text file; line numbers follow file order."""
    text = spark.read.text(path).withColumnRenamed("value", "line")
    return read_airport_lines(number_in_scan_order(text, "line_no"))




def parse_report(lines: DataFrame) -> DataFrame:
    """Count lines with at least one unreadable or missing field.

    A field is unreadable when its text is present but parses to null, and
    missing when the line has fewer than sixteen fields or the field is empty.
    """
    parts = F.split(F.col("line"), ":", -1)
    bad = []
    for i, (name, dtype) in enumerate(AIRPORT_FIELDS):
        raw = _field(parts, i)
        if dtype.typeName() == "integer":
            ok = strict_int(raw).isNotNull()
        elif dtype.typeName() == "double":
            ok = parse_decimal(raw).isNotNull()
        else:
            ok = raw.isNotNull()
        bad.append(~ok)
    any_bad = F.greatest(*[b.cast("int") for b in bad]) > 0
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(any_bad).alias("lines_with_bad_fields"))
