"""Written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeaudit.session import work_dir


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The rows of ``df``, computed once, written to the session's shared checkpoint folder and read back.

    The rows survive the loss of an executor, later steps plan with their true
    size, and values that would change from one run of ``df`` to the next,
    such as generated row ids, stay as they are.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
