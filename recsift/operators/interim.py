"""Tables that a job writes on its way."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ..session import job_folder
from ..sources.tables import write_table


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor re-reads the files instead of
    computing them again. The columns are compressed.
    """
    return _written(df, job_folder(df.sparkSession, "interim", uuid.uuid4().hex))


@contextmanager
def temporary(df: DataFrame) -> Iterator[DataFrame]:
    """As ``materialize``, for a table that only the steps inside the ``with`` block read: it is removed after them."""
    spark = df.sparkSession
    path = job_folder(spark, "interim", uuid.uuid4().hex)
    try:
        yield _written(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    """The shuffle files behind the table go as soon as it is written. Spark
    otherwise keeps them until the driver's memory is next cleaned."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        write_table(df, path)
    finally:
        conf.set(setting, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
