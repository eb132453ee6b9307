import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["airport_lines", "flight_records", "flight_responses", "point_responses",
          "forecast_responses", "forecast_periods"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def tables_dir(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def duck(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list:
    return sorted(repr(tuple(norm(x) for x in r)) for r in values)


def assert_same(df, con, sql):
    """The Spark result equals the SQL result as a multiset, columns in order."""
    rel = con.sql(sql)
    assert df.columns == rel.columns
    assert rows_of(df.collect()) == rows_of(rel.fetchall())
