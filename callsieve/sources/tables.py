"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from callsieve.sources.database import Database
from callsieve.sources.files import HadoopFileSystem, MissingTableError, escape_glob
from callsieve.sources.schemas import INPUT_TABLES

CATALOG_PREFIX = "catalog:"
JDBC_CONFIG_PREFIX = "spark.callsieve.jdbc"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    ``source`` is a directory containing ``<name>.parquet`` (a file or a directory of files),
    ``catalog:<database>`` for tables registered in the session's catalog, or a JDBC URL.

    JDBC reads use ``spark.callsieve.jdbc.connections`` connections and are range-partitioned on the first
    ID or timestamp column, or on the column set in ``spark.callsieve.jdbc.splitOn.<name>``.
    """
    schema = INPUT_TABLES[name]
    if source.startswith("jdbc:"):
        candidate_columns = [
            field.name
            for field in schema
            if field.dataType in (LongType(), TimestampNTZType())
        ]
        partition_column = spark.conf.get(
            f"{JDBC_CONFIG_PREFIX}.splitOn.{name}", next(iter(candidate_columns), None)
        )
        connections = int(spark.conf.get(f"{JDBC_CONFIG_PREFIX}.connections", "8"))
        return conform_to_schema(
            Database(spark, source).read(name, partition_column, connections), schema
        )
    if source.startswith(CATALOG_PREFIX):
        table = f"{source.removeprefix(CATALOG_PREFIX)}.{name}"
        if not spark.catalog.tableExists(table):
            raise MissingTableError(
                f"Input table '{name}' is missing: the catalog has no {table}"
            )
        return conform_to_schema(spark.table(table), schema)
    path = _resolve_table_path(spark, source, name)
    return spark.read.schema(schema).parquet(escape_glob(path)).select(schema.names)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    schema = INPUT_TABLES[name]
    path = _resolve_table_path(spark, data_dir, name)
    pattern = escape_glob(path)
    if not HadoopFileSystem(spark).is_folder(path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        pattern = pattern.removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern).select(schema.names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select(
        [col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model statistics."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if not HadoopFileSystem(spark).exists(path):
        raise MissingTableError(f"Input table '{name}' is missing: nothing at {path}")
    return path
