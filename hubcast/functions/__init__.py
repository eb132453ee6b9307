"""Column expressions: keys, labels and parsers, all JVM-side built-ins."""

from hubcast.functions.keys import flight_uuid, natural_key, uuid5_dns
from hubcast.functions.labels import (arrival_status, boolean_label, correct_values,
                                      departure_status, fill_unassigned, international_flag,
                                      is_delayed, upper_text)
from hubcast.functions.parsing import (hour_start, json_type, parse_date, parse_decimal,
                                       parse_int, parse_timestamp, strict_int, wind_mph)

__all__ = [
    "flight_uuid", "natural_key", "uuid5_dns", "arrival_status", "boolean_label",
    "correct_values", "departure_status", "fill_unassigned", "international_flag",
    "is_delayed", "upper_text", "hour_start", "json_type", "parse_date", "parse_decimal",
    "parse_int", "parse_timestamp", "strict_int", "wind_mph",
]
