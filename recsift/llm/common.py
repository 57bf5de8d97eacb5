"""What the corpus operators share: reading the corpus and saving small tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, job_folder
from ..sources.tables import read_table

#: A word is a run of anything but these: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"
#: Groups holding more than one in this many rows of a table are dealt over several tasks.
SPREAD = 1000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder,
    where it outlives the executors that made it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """As ``saved``, for tables of many rows: in compressed columns, a fraction of the size."""
    path = job_folder(df.sparkSession, "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """As ``written``; the shuffle files behind the table go as soon as it is written.

    Spark otherwise keeps them until the driver's memory is next cleaned, so
    the disk use of a job of many steps adds up.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return written(df)
    finally:
        conf.set(setting, before)


class Interim:
    """Written tables of one step, which can go once the next step is written."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.count = spark, job_folder(spark, "corpus", uuid.uuid4().hex), 0

    def written(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def with_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to what a written table says of their groups, where one
    group may hold most rows. Its column ``n`` is the number of rows in each.

    Fewer than ``SPREAD`` groups can hold over 1 / ``SPREAD`` of all rows, so
    their keys are always few enough to broadcast.
    """
    total = groups.agg(F.sum("n")).first()[0] or 1
    large = F.broadcast(groups.filter(F.col("n") * SPREAD > total).select(*keys, F.floor(F.col("n") * SPREAD / total).alias("parts")))
    part = F.coalesce(F.pmod(F.xxhash64(*rows.columns), "parts"), F.lit(0))
    parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = rows.join(large, keys, "left").withColumn("part", part).drop("parts")
    return dealt.join(groups.join(large, keys, "left").withColumn("part", parts).drop("parts"), [*keys, "part"], how).drop("part")


def whole_text(column: str = "text") -> Column:
    """A text column in which null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of doc_id, so that reruns choose the same."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
