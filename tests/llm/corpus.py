"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallypress.llm.joins import BROADCAST_SETTING
from tests.helpers import FORCE_SKEW_SETTINGS

# Force small tables through the large-input code paths, with arbitrary Arrow batch boundaries.
LARGE_INPUT_SETTINGS = FORCE_SKEW_SETTINGS | {
    BROADCAST_SETTING: "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "keep",
    "score",
    "verdict",
    "count",
    "fingerprint",
    "text_hash",
    "_part",
]

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "na", "ni", "mo"],
    "schw": ["schw", "ung", "keit", "ver", "ach", "ö", "tz", "ei"],
    "ру": ["ру", "ск", "ий", "ов", "на", "по", "жд", "ть"],
}


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents(text: str) -> list[tuple]:
    """Return edge cases: nulls, blanks, duplicate rows and IDs, and a long text ending in ``text``."""
    long_text = f"{generate_text(random.Random(9), 250_000)}\n{text}"
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "É İ ſ 😀\x00 ▁x  ́"),
        (-5, long_text),
        (-6, text),
        (-6, text),
        (-6, "another text under the same id"),
        (None, text),
        (None, None),
    ]


def make_df(spark, schema: pa.Schema, rows):
    """Build a DataFrame with extra columns to test name collisions. Rows may omit trailing values."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def make_documents_df(spark, rows):
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def read_stored_rows(source: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(source, f"{name}.parquet"), columns=list(columns))
    return list(zip(*table.to_pydict().values()))
