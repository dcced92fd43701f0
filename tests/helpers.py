"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import math
import re
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallypress.plans.sample_logs import SAMPLE_KEY
from tallypress.sources.schemas import SCHEMAS
from tallypress.support.skew import TASK_ROWS_SETTING

# Force skew handling on small tables: disable broadcast joins and split keys with over six rows.
FORCE_SKEW_SETTINGS = {
    TASK_ROWS_SETTING: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Just before the DST transition (02:00 to 03:00) in the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1, 30)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def to_epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)


def make_arrow_table(name, rows) -> pa.Table:
    """Build an Arrow table from tuples in the column order of the named schema."""
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all seven source tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(source: str, name: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{source}/{name}.parquet", columns=SCHEMAS[name].names)
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def make_request(
    seq, method, user=None, role="publisher", id=None, vote=0, text=None, **overrides
):
    """Build a ``request_log`` row. The request is anonymous if no user is given."""
    row = {
        "seq": seq,
        "ts": timestamp_at(seq % 10**6),
        "method": method,
        "auth": "valid" if user else "none",
        "username": user,
        "role": role if user else None,
        "id_article": id,
        "has_like": vote == 1,
        "has_dislike": vote == -1,
        "contenu": text,
    }
    return tuple((row | overrides).values())


def base64url(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def make_token(claims: dict | bytes, key: str = SAMPLE_KEY) -> str:
    """Build a test JWT signed with a dummy key."""
    payload = claims if isinstance(claims, bytes) else json.dumps(claims).encode()
    signing_input = ".".join(base64url(part) for part in (b'{"alg":"HS256"}', payload))
    return f"{signing_input}.{base64url(hmac.digest(key.encode(), signing_input.encode(), hashlib.sha256))}"


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float values."""
    return sorted(
        map(tuple, rows), key=lambda r: repr([v for v in r if not isinstance(v, float)])
    )


def assert_rows_equal(result, expected) -> None:
    """Assert that ``result`` (a DataFrame or list) has exactly the expected rows, in any order."""
    actual = sort_rows(result if isinstance(result, list) else result.collect())
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle in the physical plan of ``df``."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def run_sql(sql: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, source: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, source).to_pylist()]


def assert_matches_sql(result, sql: str, source: str, at_least: int = 0) -> None:
    """Assert that ``result`` has the columns, types and rows that DuckDB returns for ``sql``."""
    expected = run_sql(sql, source)
    schema = to_arrow_schema(result.schema)
    assert list(zip(schema.names, schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows_equal(result, [tuple(row.values()) for row in expected.to_pylist()])
    assert expected.num_rows >= at_least


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
