"""A profile of the star tables: rows, nulls, distinct values and text lengths by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapstar.plans import warehouse as W
from snapstar.plans.loads import load_all

PROFILE = "table_name string, column_name string, n_rows long, n_nulls long, n_distinct long, max_length int"


def profile_table(name: str, rows: DataFrame) -> DataFrame:
    """One row for each column of ``rows``, also if it has no rows. Lengths leave out
    trailing spaces and are null for columns that hold no text."""
    measures, columns = [], []
    for i, field in enumerate(rows.schema.fields):
        text = isinstance(field.dataType, T.StringType)
        length = F.max(F.length(F.rtrim(field.name))) if text else F.first(F.lit(None)).cast("int")
        measures += [F.count_if(F.col(field.name).isNull()).alias(f"nulls_{i}"), F.count_distinct(field.name).alias(f"distinct_{i}"), length.alias(f"length_{i}")]
        columns.append(F.struct(F.lit(name), F.lit(field.name), "n_rows", f"nulls_{i}", f"distinct_{i}", F.col(f"length_{i}").cast("int")).cast(T._parse_datatype_string(PROFILE)))
    return rows.agg(F.count("*").alias("n_rows"), *measures).select(F.inline(F.array(*columns)))


def profile_star_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load all three stars and profile their nine tables."""
    wh = load_all(spark, root, "profiled")
    return reduce(DataFrame.unionByName, [profile_table(name, wh.read(name)) for name, spec in W.TABLES.items() if spec.kind != "staging"])
