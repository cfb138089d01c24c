"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # If this is unset, the reader treats a NUL character in quoted text as an escape and drops it.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options
) -> DataFrame:
    """Read CSV files. Empty fields are null; a malformed record or mismatched header fails the job.

    Types are inferred if no schema is given. Only strings can contain quoted line breaks, so files
    whose schema has no string columns are split across tasks; others are read one file per task.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, **options
    )
    if schema is None:
        return reader.csv(path, inferSchema=True, multiLine=True)
    return reader.csv(
        path,
        schema,
        multiLine=any(isinstance(field.dataType, StringType) for field in schema),
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first file, reading only its first line."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV directory at `path` and return a DataFrame that reads it back.

    Empty strings are read back as null; all other values round-trip unchanged.
    """
    df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite", lineSep="\n")
    return read_csv(df.sparkSession, path, df.schema, lineSep="\n")
