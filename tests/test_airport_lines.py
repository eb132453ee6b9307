"""Airport list parsing on hand-made odd lines."""

import tempfile

from hubcast.cli import main
from hubcast.plans import airports

# Made-up airport list lines for the test.
LINES = [
    (1, "KHUB:HUB:HUB INTL :HUBTOWN:USA:032:30:00:N:097:15:00:W:00180:32.5:-97.25"),
    (2, "EFAR:far:FAR FIELD:N/A:ENGALND:051:30:00:N:000:30:00:W:0a25:52.5:-0.5:extra"),
    (3, "KNUL::NO CODE:::040:00:00:N:100:00:00:W:-0003"),
    (4, "ZZER:ZER:ZERO:Z:ENGLAND:000:00:00:N:000:00:00:E:00000:0:0"),
    (5, "QDEC:DEC:BAD DEC:Q:USA:10:0:0:N:10:0:0:E:1:1e5:NaN"),
]


def lines_root(spark) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(LINES, "line_no bigint, line string").write.parquet(
        f"{root}/airport_lines.parquet")
    return root


def test_fields_follow_the_parsing_rules(spark):
    rows = {r["line_no"]: r for r in airports.read_airport_lines(spark, lines_root(spark)).collect()}
    assert rows[1]["airport"] == "HUB INTL " and rows[1]["altitude"] == 180
    assert rows[2]["iata"] == "far" and rows[2]["city"] == "N/A" and rows[2]["altitude"] is None
    assert rows[2]["longitude_decimal_degrees"] == -0.5
    assert rows[3]["iata"] is None and rows[3]["city"] is None and rows[3]["altitude"] == -3
    assert rows[3]["latitude_decimal_degrees"] is None
    assert rows[5]["latitude_decimal_degrees"] is None and rows[5]["longitude_decimal_degrees"] is None


def test_dimension_fixes_only_the_misspelling(spark):
    dim = {r["icao"]: r for r in airports.airport_dimension_refresh(spark, lines_root(spark)).collect()}
    assert dim["EFAR"]["country"] == "ENGLAND" and dim["ZZER"]["country"] == "ENGLAND"
    assert dim["KHUB"]["country"] == "USA"


def test_coordinate_issues(spark):
    got = sorted((r["line_no"], r["issue"])
                 for r in airports.airport_coordinate_check(spark, lines_root(spark)).collect())
    assert got == [(2, "mismatch"), (3, "unreadable"), (4, "zero"), (5, "unreadable")]


def test_command_line_prints_a_query(spark, capsys):
    main(["airport_code_conflicts", lines_root(spark), "--show", "5"])
    assert "line_count" in capsys.readouterr().out
