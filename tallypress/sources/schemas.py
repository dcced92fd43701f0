"""Declared schemas of the three stored tables and the four logs.

The service's own column names are French: ``contenu`` is an article's text, ``liker`` the table
of votes and ``utilisateur`` the table of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_INT = IntegerType()
_FLAG = BooleanType()
_TEXT, _TIME = StringType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _log(**columns: DataType) -> StructType:
    """Build a log schema. ``seq`` is the processing order; rows that share it are duplicates."""
    return _build_schema(seq=_BIGINT, ts=_TIME, **columns)


SCHEMAS = {
    "article": _build_schema(
        id_article=_BIGINT, date_publication=_TIME, contenu=_TEXT, username=_TEXT
    ),
    "liker": _build_schema(id_article=_BIGINT, username=_TEXT, like_status=_INT),
    "utilisateur": _build_schema(username=_TEXT, role=_TEXT),
    "request_log": _log(
        method=_TEXT,
        auth=_TEXT,
        username=_TEXT,
        role=_TEXT,
        id_article=_BIGINT,
        has_like=_FLAG,
        has_dislike=_FLAG,
        contenu=_TEXT,
    ),
    "raw_log": _log(method=_TEXT, url=_TEXT, headers=MapType(_TEXT, _TEXT), body=_TEXT),
    "vote_log": _log(id_article=_BIGINT, username=_TEXT, like_status=_INT),
    "login_log": _log(method=_TEXT, username=_TEXT, password_ok=_FLAG),
}

STORED_TABLES = ("article", "liker", "utilisateur")
_SECRET_COLUMN = "password"

# Keyed by (actual type, expected type). Timestamps are converted to TIMESTAMP_NTZ in UTC.
_LOSSLESS_CASTS = {
    ("tinyint", "int"): "int({})",
    ("smallint", "int"): "int({})",
    ("int", "bigint"): "bigint({})",
    ("timestamp", "timestamp_ntz"): (
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros({}) * INTERVAL '0.000001' SECOND"
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to the declared columns, column order and types of table ``name``.

    A type mismatch is accepted only if the cast is lossless. Stored tables keep any extra
    columns, except the password hash, which no job ever reads.
    """
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[name]
    }
    actual_types = dict(df.dtypes)
    errors, casts = [], {}
    for column, expected in expected_types.items():
        actual = actual_types.get(column, "missing")
        if (actual, expected) in _LOSSLESS_CASTS:
            casts[column] = F.expr(_LOSSLESS_CASTS[actual, expected].format(column))
        elif actual != expected:
            errors.append(f"{column} should be {expected} but is {actual}")
    if errors:
        raise SchemaMismatchError(f"Table {name}: {'; '.join(errors)}.")
    extra_cols = [
        column
        for column in actual_types
        if name in STORED_TABLES
        and column not in expected_types
        and column.lower() != _SECRET_COLUMN
    ]
    return (df.withColumns(casts) if casts else df).select(*expected_types, *extra_cols)
