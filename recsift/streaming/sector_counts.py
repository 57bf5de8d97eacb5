"""Running count of distinct news items per sector over the news feed read
as a stream.

The feed re-delivers items and some arrive days late, so de-duplication is
by ``news_id`` with no watermark: a copy is dropped however late it comes,
and no late item is ever discarded. The de-duplication state therefore
holds every id seen; the RocksDB state store keeps it off the JVM heap.

Each micro-batch writes the complete per-sector counts to its own epoch
folder, replacing that folder if the epoch is replayed after a failure, so
the output is exactly-once. Stopping and restarting with the same
checkpoint folder resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.index_store import list_dirs

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def sector_counts(items: DataFrame) -> DataFrame:
    """Distinct news items per non-null sector (a streaming or batch frame)."""
    return (
        items.dropDuplicates(["news_id"])
        .where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def _write_epoch(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id:012d}")

    return write


def run_sector_counts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Process every file now in ``source`` (continuing from ``checkpoint``)
    and stop."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = sector_counts(reader.parquet(source))
    query = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_epoch(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts written by the newest committed micro-batch."""
    epochs = [d for d in list_dirs(spark, out_dir) if d.startswith("epoch=")]
    if not epochs:
        return spark.createDataFrame([], "sector string, items bigint")
    return spark.read.parquet(f"{out_dir}/{epochs[-1]}").select("sector", F.col("items").cast("long"))
