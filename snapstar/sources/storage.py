"""File-system questions asked through Hadoop's FileSystem API, so the same
code works on local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def materialize(df, label: str = "stage"):
    """Write ``df`` once as Parquet to a fresh folder under the shared folder
    and return it read back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and computes the plan exactly once, unlike an
    RDD checkpoint of an uncached plan, which runs it twice.
    """
    from snapstar.session import fresh_dir

    where = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(where)
    return df.sparkSession.read.schema(df.schema).parquet(where)
