"""Parsers from landed text to typed values. Bad text becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"
DATED_PATTERN = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """ISO-8601 text to an instant, honouring any offset; unreadable text is null.

    A time without a date is unreadable: it would otherwise be taken as today's.
    """
    return F.when(_c(c).cast("string").rlike(DATED_PATTERN), _c(c).try_cast("timestamp"))


def parse_date(c) -> Column:
    """'YYYY-MM-DD' text to a date; unreadable text is null."""
    return _c(c).try_cast("date")


def parse_int(c) -> Column:
    """Text or number to a 32-bit integer; unreadable or out-of-range is null."""
    return _c(c).try_cast("int")


def strict_int(c) -> Column:
    """Optional sign and decimal digits only ('00180' is 180); anything else is null."""
    col = _c(c)
    return F.when(col.rlike(INT_PATTERN), col.try_cast("int"))


def parse_decimal(c) -> Column:
    """A plain decimal number ('-97.050', '.5') to double; anything else is null."""
    col = _c(c)
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def hour_start(ts) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.date_trunc("hour", _c(ts))


def wind_mph(c) -> Column:
    """Wind text to miles per hour: 'N mph' gives N, 'A to B mph' gives B, else null."""
    col = _c(c)
    m = F.regexp_extract(col, r"^\s*(?:[0-9]+\s+to\s+)?([0-9]+)\s+mph\s*$", 1)
    return F.when(m != "", m.try_cast("int"))


def json_type(v: Column) -> Column:
    """JSON type of a variant value: string, integer, number, boolean, object, array.

    JSON null (and a missing value) gives null. An integer is a number written
    without fraction or exponent: the variant parser keeps such literals as
    integers, or as a scale-0 decimal only when they exceed 64 bits, while a
    literal with a fraction becomes a decimal of at most 18 digits or a double.
    """
    t = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
            .when(t.startswith("DECIMAL"), F.when(t.rlike(r"^DECIMAL\((19|[2-9][0-9]|1[0-9]{2}),0\)$"),
                                                  F.lit("integer")).otherwise(F.lit("number")))
            .when(t.isin("DOUBLE", "FLOAT"), F.lit("number"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lower(t)))
