"""Helpers for the Parquet tables that jobs read and publish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.schemas import INPUT_TABLES, column_types
from viewledger.sizes import repartition_for_parsing
from viewledger.sources.files import Location


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def has_table(spark: SparkSession, tables_dir: str, name: str) -> bool:
    return Location(spark, table_path(tables_dir, name)).exists()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table (a file or a directory, partitioned or not) with its declared schema."""
    schema = INPUT_TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.selectExpr(*column_types(schema))


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "collection_runs")


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, tables_dir, "raw_responses"))


def read_as_delivered(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, so loads can validate it.

    Applying the declared schema would silently fill missing columns with nulls.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    null_cols = [
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in column_types(schema).items()
    ]
    return spark.range(1).select(*null_cols).where(F.lit(False))


def align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in `schema`, filling missing ones with typed nulls."""
    existing_cols = set(df.columns)
    dtypes = column_types(schema)
    return df.selectExpr(
        *[
            name if name in existing_cols else f"cast(NULL AS {dtypes[name]}) AS {name}"
            for name in dtypes
        ]
    )


def format_schema(df: DataFrame) -> str:
    """Format a flat DataFrame's schema as a DDL string, as used in `viewledger.schemas`."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
