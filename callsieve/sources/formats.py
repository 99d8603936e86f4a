"""File formats and the read and write options needed for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callsieve.sources.files import escape_glob


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to ``path``, which must not already exist."""
        df.write.format(self.name).options(**self.write_options).partitionBy(
            *partition_by
        ).save(path)

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str,
        *paths: str,
        **options: object,
    ) -> DataFrame:
        reader = (
            spark.read.format(self.name)
            .schema(schema)
            .options(**{**self.read_options, **options})
        )
        return reader.load([escape_glob(path) for path in paths])


PARQUET = FileFormat("parquet")

# Text formats would otherwise truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

JSON = FileFormat(
    "json",
    write_options={**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    read_options={"mode": "FAILFAST"},
)

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". By default the reader treats both as
# null, so nullValue is set to a random sentinel that does not occur in the data.
CSV = FileFormat(
    "csv",
    write_options={**_CSV_DIALECT, **_TIMESTAMP_OPTIONS},
    read_options={
        **_CSV_DIALECT,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
)
