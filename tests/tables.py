"""Helpers for building small test tables and for reading and writing them without Spark."""

from collections import namedtuple
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftree.sources import schemas

INPUT_TABLES = (
    schemas.FETCH_LOG,
    schemas.PAGES,
    schemas.RAW_LISTINGS,
    *schemas.MODEL_TABLES,
    schemas.GAZETTEER,
    schemas.BACKUP_SETS,
    schemas.JOB_RUNS,
    schemas.SECURITY_LOG,
    schemas.ACTIVITY_LOG,
)


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_parquet_file(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def read_rows(data_dir: str, table_name: str) -> list:
    """Read a Parquet table from `data_dir` as a list of named tuples."""
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    row_type = namedtuple("StoredRow", table.column_names)
    return [row_type(**row) for row in table.to_pylist()]


def make_raw_row(
    ingest_seq: int,
    house_id: object,
    price: str | None = "$300,000",
    address: str | None = "1 Elm St, Ashby, QA 12345",
    details: str | None = "3 bds2 ba1,500 sqft",
    at: str = "2024-03-01",
) -> tuple:
    """Build a raw listing row whose fields default to valid values."""
    link = (
        None if house_id is None else f"https://listings.example/home/{house_id}_zpid/"
    )
    return ingest_seq, price, address, details, link, datetime.fromisoformat(at)
