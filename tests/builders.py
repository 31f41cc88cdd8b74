"""Builders for small test tables. All names and prices are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from yardbook.schema import DELIVERIES, LOTS

TODAY = date(2025, 4, 16)
NOON = datetime(2025, 4, 16, 12)
SHORT_HEADER = "Category,Weight Range,Head Count,Avg Lwt c/kg,Avg $/Head"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null; timestamps are UTC."""
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def lot(**overrides: object) -> dict:
    """Build a lot row from default values and the given column overrides."""
    defaults = {
        "saleyard": "Alder",
        "report_date": TODAY,
        "category": "Steer",
        "weight_range": "200-280",
        "sale_prefix": "Feeder",
        "head_count": 10,
        "avg_lwt_ckg": 400,
        "avg_price_head": 1000,
    }
    return defaults | overrides


def lots_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, LOTS, rows)


def make_report_csv(*lines: str) -> str:
    """Build a CSV report with the given price lines under ``SHORT_HEADER``."""
    return "\n".join(["Weekly sale", "", SHORT_HEADER, *lines, ""])


def deliveries_table(spark: SparkSession, *files: tuple[str, str]) -> DataFrame:
    """Build deliveries from (name, content) pairs, with IDs from 1 and arrivals an hour apart."""
    rows = (
        (delivery_id, name, NOON + timedelta(hours=delivery_id), content)
        for delivery_id, (name, content) in enumerate(files, 1)
    )
    return table(spark, DELIVERIES, rows)


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(
    monkeypatch, target: object, name: str, call: int = 1, after: bool = False
) -> None:
    """Patch a function to fail on one call, before or after it runs. Other calls are unaffected."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(name)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(name)

    monkeypatch.setattr(target, name, wrapper)
