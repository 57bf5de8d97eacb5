"""Prepare a corpus for training: filter, de-duplicate, mix and encode its documents.

Each stage takes (spark, docs, tables folder) and returns a table that is
written before the next stage reads it, so a lost executor costs at most one
stage's work.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsift.llm import bpe, exact_dedup, near_dedup, source_mixing, toxicity
from recsift.llm.common import documents, whole_text
from recsift.session import job_folder
from recsift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_dedup.keep_one_per_group(docs, length=5)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return source_mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return docs.withColumn("ids", bpe.encode(whole_text(), spark)).select("doc_id", "source", "lang", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table to encoded documents."""
    folder = job_folder(spark, "corpus", uuid.uuid4().hex)

    def written(docs: DataFrame, step: tuple[int, tuple]) -> DataFrame:
        number, (_, stage) = step
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(written, enumerate(STAGES), documents(spark, sf_dir))
