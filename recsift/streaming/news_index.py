"""A saved news index that takes in new items as they arrive.

The vocabulary is fitted once and never changes, so adding an item never
changes another item's weights. Each micro-batch becomes a segment of its own:
the records and postings of items not seen before. A segment counts only once
both of its tables are complete, so a search never sees a half-added batch.
After a stop the stream goes on from its last committed batch: a segment cut
short is written again, a complete one is left as it is.

A re-delivered copy is dropped however late it comes: the stream's state holds
every id it has seen, in RocksDB. Items without a known term have a record
but no postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.indexing import TextIndex, materialize
from ..operators.prepare import clean_news
from ..operators.term_vectors import record_words, term_totals, unit_vectors
from ..operators.tfidf import DEFAULT_MAX_TERMS, choose_terms
from ..sources.index_store import SavedIndex, list_dirs, path_exists
from .sector_counts import use_rocksdb_state

KEY, TEXT = "news_id", "market_text"
POSTINGS = f"{KEY} bigint, term string, weight double"


def fit_news_index(spark: SparkSession, items: DataFrame, root: str, max_terms: int = DEFAULT_MAX_TERMS) -> None:
    """Fit and save the vocabulary on raw ``items``, unless ``root`` has one."""
    if path_exists(spark, f"{root}/meta/_SUCCESS"):
        return
    records = materialize(clean_news(items))
    n_fit = records.count()
    vocabulary = choose_terms(term_totals(record_words(records, KEY, TEXT, unique_keys=True)), n_fit, max_terms).terms
    vocabulary.write.mode("overwrite").parquet(f"{root}/vocabulary")
    fitted = TextIndex(records=records, vocabulary=vocabulary, postings=records, key=KEY, n_fit=n_fit, max_terms=max_terms)
    fitted.meta("news").write.mode("overwrite").parquet(f"{root}/meta")


def segment_writer(spark: SparkSession, root: str):
    """What adds one micro-batch of new raw items to the index."""
    vocabulary = spark.read.parquet(f"{root}/vocabulary")

    def write(batch: DataFrame, epoch: int) -> None:
        segment = f"{root}/segments/{epoch:012d}"
        if path_exists(spark, f"{segment}/postings/_SUCCESS"):
            return  # written before a stop, and committed only now
        clean_news(batch).write.mode("overwrite").parquet(f"{segment}/records")
        records = spark.read.parquet(f"{segment}/records")
        unit_vectors(record_words(records, KEY, TEXT, unique_keys=True), vocabulary, KEY).write.mode("overwrite").parquet(f"{segment}/postings")

    return write


def add_news(
    spark: SparkSession, source: str, schema: T.StructType, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> None:
    """Add every item now in ``source`` that the index under ``root`` doesn't have yet, and stop."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source).dropDuplicates([KEY]).writeStream.foreachBatch(segment_writer(spark, root))
    stream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def read_news_index(spark: SparkSession, root: str) -> SavedIndex:
    """The index as of its last complete segment, ready for searches."""
    segments = [f"{root}/segments/{s}" for s in list_dirs(spark, f"{root}/segments")]
    complete = [s for s in segments if path_exists(spark, f"{s}/postings/_SUCCESS")]
    records = clean_news(spark.createDataFrame([], "news_id bigint, date string, headline string, market_event string, index_change_percent string, trading_volume string, sector string, sentiment string, impact_level string, related_company string"))
    read = lambda table, schema: spark.read.schema(schema).parquet(*[f"{s}/{table}" for s in complete]) if complete else spark.createDataFrame([], schema)
    return SavedIndex(
        records=read("records", records.schema), vocabulary=spark.read.parquet(f"{root}/vocabulary"),
        postings=read("postings", spark.createDataFrame([], POSTINGS).schema), meta=spark.read.parquet(f"{root}/meta"), key=KEY, location=root,
    )
