"""Business labels derived from flight fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_text(c) -> Column:
    """Upper-case text with full Unicode case mapping; null stays null."""
    return F.upper(_c(c))


def boolean_label(c) -> Column:
    """A boolean as the text 'TRUE' or 'FALSE'; null stays null."""
    return F.upper(_c(c).cast("string"))


def correct_values(c, mapping: dict) -> Column:
    """Replace whole values found in ``mapping``; every other value is kept."""
    col = _c(c)
    out = None
    for bad, good in mapping.items():
        out = (F.when(col == F.lit(bad), F.lit(good)) if out is None
               else out.when(col == F.lit(bad), F.lit(good)))
    return col if out is None else out.otherwise(col)


def fill_unassigned(c) -> Column:
    """A missing gate or belt reads 'UNASSIGNED'; an empty text stays empty."""
    return F.coalesce(_c(c), F.lit("UNASSIGNED"))


def international_flag(country, home: str = "USA") -> Column:
    """'N' for the home country, 'Y' otherwise; an unknown airport counts as 'Y'."""
    return F.when(_c(country) == F.lit(home), F.lit("N")).otherwise(F.lit("Y"))


def is_delayed(delay) -> Column:
    """A delay is late only when present and strictly above zero."""
    d = _c(delay)
    return d.isNotNull() & (d > 0)


def departure_status(status="flight_status", departure_delay="departure_delay") -> Column:
    """Departure board label; the first matching rule wins.

    landed -> LANDED; scheduled with a delay -> DELAYED; any other delayed
    flight -> ENROUTE DELAYED; otherwise the raw status upper-cased.
    """
    s, d = _c(status), _c(departure_delay)
    return (F.when(s == "landed", F.lit("LANDED"))
            .when((s == "scheduled") & is_delayed(d), F.lit("DELAYED"))
            .when(is_delayed(d), F.lit("ENROUTE DELAYED"))
            .otherwise(F.upper(s)))


def arrival_status(status="flight_status", arrival_delay="arrival_delay",
                   departure_delay="departure_delay") -> Column:
    """Arrival board label; the first matching rule wins.

    landed -> LANDED; late arrival -> DELAYED; late departure -> DEPART DELAYED;
    scheduled -> ON TIME; otherwise the raw status upper-cased.
    """
    s, a, d = _c(status), _c(arrival_delay), _c(departure_delay)
    return (F.when(s == "landed", F.lit("LANDED"))
            .when(is_delayed(a), F.lit("DELAYED"))
            .when(is_delayed(d), F.lit("DEPART DELAYED"))
            .when(s == "scheduled", F.lit("ON TIME"))
            .otherwise(F.upper(s)))
