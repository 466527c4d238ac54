"""Reading source tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import work_path


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus: one row per document with at least ``doc_id``, ``text`` and ``source``."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    The result no longer depends on the tasks that made it, so the loss of an
    executor never recomputes (or changes) it.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
