"""Deterministic flight keys.

A flight observation is keyed by the version-5 UUID (RFC 4122) of its
flight number, date and raw status. The hash is built from Spark built-ins,
so the key stays inside whole-stage code generation instead of calling a
Python UUID library once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# RFC 4122 name-space UUID for DNS names, as 32 hex digits.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def natural_key(*columns) -> Column:
    """Join key parts with '-'; a null part is written as the text 'None'."""
    return F.concat_ws("-", *[F.coalesce(F.col(c) if isinstance(c, str) else c,
                                         F.lit("None")) for c in columns])


def uuid5_dns(name: Column) -> Column:
    """Version-5 UUID of ``name`` (UTF-8) in the DNS name space, lower-case text.

    SHA-1 over namespace bytes + name; keep 128 bits, set the version nibble to 5
    and the variant bits to 10xx, then format as 8-4-4-4-12.
    """
    h = F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def flight_uuid(flight_iata="flight_iata", flight_date="flight_date",
                flight_status="flight_status") -> Column:
    """The flight key: UUID-5 of 'flight_iata-flight_date-flight_status' (raw text)."""
    return uuid5_dns(natural_key(flight_iata, flight_date, flight_status))
