"""Helpers that let the corpus operators run NumPy and Arrow code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rooftree
from rooftree.operators.rows import unique_column_name
from rooftree.sources.folders import Folder
from rooftree.sources.scratch import get_checkpoint_dir

# Texts are processed in slices of roughly this size to bound memory usage regardless of Spark's batch size.
SLICE_BYTES = 2 * 1024**2


class WorkerCachedModel:
    """Base class for broadcast models. Cached properties are excluded from pickling and rebuilt once per worker."""

    def __getstate__(self) -> dict:
        cached_names = {
            name
            for name, member in vars(type(self)).items()
            if isinstance(member, cached_property)
        }
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_names
        }


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to executors. Skipped if imported from an archive, which spark-submit distributes."""
    package_dir = Path(rooftree.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_path = (
        Folder(spark, get_checkpoint_dir(spark))
        / f"{package_dir.name}-{uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Parsing needs a session, so call this on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced, as tasks expect."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each exceeding ``target_bytes`` by at most its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def with_text_results(
    docs: DataFrame, compute: Callable[..., Sequence], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` by running ``compute`` on slices of the text column and any ``extra_cols``.

    ``compute`` returns one array per output column. Only the text and ``extra_cols`` are sent to the Python workers.
    Existing columns with the same name as an output column are overwritten.
    """
    ship_package(docs.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        # Python workers are reused, and Arrow's memory pool retains allocations from earlier tasks.
        pa.default_memory_pool().release_unused()
        results = (
            compute(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(list(result), arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Spark would inline a deterministic UDF into any downstream filter on its output and evaluate it twice.
    compute_udf = F.arrow_udf(
        compute_batch, StructType.fromDDL(schema)
    ).asNondeterministic()
    struct_col = unique_column_name(docs, "results")
    with_struct = docs.withColumn(
        struct_col, compute_udf(sanitised_text(), *extra_cols)
    )
    return with_struct.withColumns(
        {name: F.col(struct_col)[name] for name in arrow_schema.names}
    ).drop(struct_col)
