"""Helpers for building small test datasets."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.schemas import MINUTE_BARS
from candlemill.sources.inputs import TABLE_SCHEMAS

at = datetime.fromisoformat


def make_bar(
    ts: str | datetime | None, price: float = 10.0, code: str = "0050", **fields
) -> dict:
    """Build a valid bar with equal OHLC prices, then apply any overrides in `fields`."""
    prices = dict.fromkeys(("open", "high", "low", "close"), price)
    timestamp = at(ts) if isinstance(ts, str) else ts
    return {
        "code": code,
        "ts": timestamp,
        **prices,
        "volume": 1,
        "amount": price,
        **fields,
    }


def stock(
    code: str, exchange: str = "TSE", category: str | None = "01", **fields
) -> dict:
    listing = {
        "exchange": exchange,
        "kind": "stock",
        "code": code,
        "category": category,
    }
    return {**listing, "name": f"Stock {code}", **fields}


def assign_seq(rows: list[dict]) -> list[dict]:
    """Set each missing `seq` to the row's 1-based position."""
    return [{"seq": seq, **row} for seq, row in enumerate(rows, 1)]


def file_lines(files: dict[str, str]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.removesuffix("\n").split("\n"), 1)
    ]


def make_arrow_table(rows: list[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list[dict | tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bars_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, assign_seq(rows), MINUTE_BARS)


def write_inputs(folder: Path, **tables: list) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_files(folder: Path | str) -> dict[str, str]:
    paths = sorted(path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in paths}


def inject_task_failure(df: DataFrame, condition: str) -> DataFrame:
    """Return `df` with a check that fails any task evaluating a row that matches `condition`."""
    # The partition id stops the optimiser from evaluating the check before any task runs.
    should_succeed = ~F.expr(condition) | (F.spark_partition_id() < 0)
    return df.repartition(4).where(
        F.assert_true(should_succeed, "planned failure").isNull()
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(x is not None, x) for x in row])
