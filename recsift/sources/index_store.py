"""Saving and loading a search index as a folder of Parquet tables.

An index is four tables: ``records`` (the searchable rows and the fields a
hit shows), ``vocabulary`` (term, term_id, cf, df, idf), ``postings``
(row key, term, weight) and a one-row ``meta`` (fit size and settings).

Each save goes to a new version folder under the index root, and ``meta``
is written last, so a reader only ever sees complete versions: a rerun
replaces the index whole, and a save that stops half way leaves the previous
version in place. The postings of an index with a capped vocabulary are kept as
one short row per record (term ids, counts and the vector's length), a small
part of what they take as weights, and are spelled out when read.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.term_vectors import postings_of
from .tables import write_table

TABLES = ("records", "vocabulary", "postings", "meta")


@dataclass
class SavedIndex:
    """The four tables of an index and where they were read from."""

    records: DataFrame
    vocabulary: DataFrame
    postings: DataFrame
    meta: DataFrame
    key: str
    location: str | None = None
    vectors: DataFrame | None = None  # the postings in one short row per record

    def stored(self) -> list[DataFrame]:
        """The four tables as their files hold them."""
        return [self.records, self.vocabulary, self.postings if self.vectors is None else self.vectors, self.meta]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def _complete_versions(spark: SparkSession, root: str) -> list[str]:
    return [v for v in list_dirs(spark, root) if path_exists(spark, f"{root}/{v}/meta/_SUCCESS")]


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = _complete_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def save_index(index: SavedIndex, root: str) -> str:
    """Write the four tables to a new version folder under ``root``; return it."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    location = f"{root.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"
    records, vocabulary, postings, meta = index.stored()
    write_table(records, f"{location}/records")
    vocabulary.coalesce(1).write.mode("errorifexists").parquet(f"{location}/vocabulary")
    write_table(postings, f"{location}/postings")
    meta.coalesce(1).write.mode("errorifexists").parquet(f"{location}/meta")
    return location


def load_index(spark: SparkSession, root: str, key: str) -> SavedIndex:
    """Read the newest complete version under ``root``.

    Raises ``FileNotFoundError`` when there is none, and lets Spark raise
    when a table of it is unreadable.
    """
    location = latest_version(spark, root)
    if location is None:
        raise FileNotFoundError(f"no saved index under {root}")
    return load_index_at(spark, location, key)


def load_index_at(spark: SparkSession, location: str, key: str) -> SavedIndex:
    tables = {}
    for name in TABLES:
        path = f"{location}/{name}"
        if not path_exists(spark, path):
            raise FileNotFoundError(f"index table {name} is missing at {location}")
        tables[name] = spark.read.parquet(path)
    vectors = None
    if "counts" in tables["postings"].columns:
        vectors = tables["postings"]
        tables["postings"] = postings_of(vectors, tables["vocabulary"], key)
    return SavedIndex(key=key, location=location, vectors=vectors, **tables)
