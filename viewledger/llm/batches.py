"""Helpers for running NumPy code over Arrow batches of text, in slices of bounded size."""

import os
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.functions.columns import ColumnOrName, as_column
from viewledger.llm.ragged import Ragged

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Temporary arrays are many times larger than the input text. This size keeps them in the CPU cache.
SLICE_BYTES = 1 << 19


def utf8(text: ColumnOrName) -> Column:
    """Encode text as valid UTF-8 bytes, treating null as an empty string."""
    valid_text = F.make_valid_utf8(as_column(text).cast("string"))
    return F.coalesce(valid_text, F.lit("")).cast("binary")


class OutputSchema:
    """Output schema of a Python task. Creating one makes this package importable by local workers."""

    def __init__(self, columns: str):
        _add_package_to_worker_path(SparkSession.active())
        self.schema = StructType.fromDDL(columns)
        self._arrow_schema = to_arrow_schema(self.schema)

    def batch(self, **columns) -> pa.RecordBatch:
        arrays = [
            _to_arrow_array(columns[field.name], field.type)
            for field in self._arrow_schema
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self._arrow_schema)

    def table(self, **columns) -> pa.Table:
        return pa.Table.from_batches([self.batch(**columns)])


def compute_arrow_columns(
    input_col: Column,
    compute: Callable[[Ragged], Columns],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> dict[str, Column]:
    """Apply `compute` to a non-null binary column as a scalar Arrow UDF and return its columns.

    Only `input_col` is serialized to Python, and Spark evaluates `compute` once for all output
    columns used in the same `select` or `where`.
    """
    output = OutputSchema(columns)

    def evaluate(batch: pa.Array) -> pa.Array:
        chunks = Ragged.from_binary(batch).slices(slice_bytes)
        results = [output.batch(**compute(chunk)).to_struct_array() for chunk in chunks]
        # Workers are reused, and Arrow would otherwise retain the memory of their largest batch.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    result = F.arrow_udf(evaluate, output.schema)(input_col)
    return {name: result[name] for name in output.schema.names}


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. On a cluster, use --py-files."""
    sc = spark.sparkContext
    source_root = str(Path(__file__).resolve().parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and source_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, source_root])
        )
