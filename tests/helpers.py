"""Helpers for building small synthetic test tables and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.rules import MetricRules
from threadmill.schemas import TABLE_SCHEMAS

at = datetime.fromisoformat

# The lookback window for these rules starts at 2024-05-22 00:00 (exclusive).
METRIC_RULES = MetricRules(as_of=at("2024-06-01 12:00"), days=10)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(spark, name, rows):
    """Create a DataFrame with the named table's schema. ``site`` defaults to 'a', and timestamps may be ISO strings."""

    def parse_timestamps(row):
        return row | {
            key: at(value)
            for key, value in row.items()
            if key.endswith("_at") and isinstance(value, str)
        }

    return create_df(
        spark,
        TABLE_SCHEMAS[name],
        [{"site": "a", **parse_timestamps(row)} for row in rows],
    )


def post(post_id, owner_id, created_at=None, comment_count=None, **fields):
    return {
        "post_id": post_id,
        "owner_id": owner_id,
        "created_at": created_at,
        "comment_count": comment_count,
        **fields,
    }


def user(user_id, **fields):
    return {"user_id": user_id, **fields}


def comment(comment_id, post_id, user_id=None, created_at=None, **fields):
    return {
        "comment_id": comment_id,
        "post_id": post_id,
        "user_id": user_id,
        "created_at": created_at,
        **fields,
    }


def change(change_id, op, changed_at, row, received_at=None):
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "received_at": received_at or changed_at,
        **row,
    }


def build_listing_html(*files):
    rows = "".join(
        f"<tr><td><a>{name}</a> (view)</td><td>{day}</td><td>{size}</td></tr>"
        for name, day, size in files
    )
    return f"<table><tr><td>Up</td><td></td><td></td></tr>{rows}</table>"


def page(page_id, day, html, url="http://m/"):
    return {
        "page_id": page_id,
        "url": url,
        "fetched_at": f"2024-06-{day:02d}",
        "html": html,
    }


def dump_lines(spark, files):
    """Create a dump_lines DataFrame from {(site, file name): [line, ...]}, with non-contiguous line numbers."""
    rows = [
        (*file, 10 * index, line)
        for file, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return create_df(spark, TABLE_SCHEMAS["dump_lines"], rows[::-1])


def read_staged_bytes(file):
    return b"".join(
        part.read_bytes()
        for part in sorted(Path(file.path.removeprefix("file:")).glob("part-*"))
    )


def collect_row_counts(df, *columns):
    """Collect rows as a multiset of tuples, so comparisons ignore order but count duplicates."""
    return row_multiset(*(df.select(*columns) if columns else df).collect())


def row_multiset(*rows):
    return Counter(
        tuple(round(value, 7) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def evaluate_column_function(spark, function, texts):
    """Apply a column function to ``texts`` and return the results as a list."""
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(function(df.text)).collect()]


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a specific point in a test."""


def simulate_crash(*_args, **_kwargs):
    raise SimulatedCrash("stopped by the test")
