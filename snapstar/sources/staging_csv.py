"""CSV export of staging tables and the positional read-back a bulk loader
does: header skipped, columns bound by position. Null is written as \\N, which keeps it
apart from ''; text that begins with a backslash gets one more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A dialect that survives commas, quotes and newlines in names and keeps
# microsecond instants with their offset.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}


def export_csv(df: DataFrame, path: str) -> None:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts})
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_positional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported CSV binding columns by position to ``schema``."""
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    rows = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )
    return rows.withColumns({c: F.when(F.col(c).startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)) for c in texts})
