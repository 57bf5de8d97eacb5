"""Shared pieces of the jobs: where saved tables live, load-or-build of
indexes, and the validated request log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators.indexing import TextIndex
from ..operators.requests import validate_requests
from ..session import job_folder, source_tag
from ..sources.index_store import SavedIndex, latest_version, load_index_at, save_index
from ..sources.tables import read_table, table_path


#: The table behind each family of saved tables, named by the first word of its name.
SOURCE_TABLES = {
    "healthcare": "admissions", "education": "policies", "financial": "news_events", "documents": "documents", "request": "search_requests",
}


def source_state(spark: SparkSession, path: str) -> str:
    """A table's path plus the path, size and modification time of every file
    in it, at any depth, so saved tables are keyed by their exact input."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(root, True)
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return path + "|" + "|".join(sorted(found))


def saved_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder of one job's saved tables for one state of the table it reads."""
    table = table_path(tables_dir, SOURCE_TABLES[name.split("_")[0]])
    return job_folder(spark, source_tag(source_state(spark, table)), name)


def stream_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder of one stream's progress and output. It depends on the source's
    path alone, so the stream goes on where it stopped when files arrive."""
    return job_folder(spark, source_tag(tables_dir), name)


def stream_source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str | None]:
    """The folder to read a table from as a stream, and the file name to keep to if the table is one file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, table))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return table_path(tables_dir, table), None
    return tables_dir, f"{table}.parquet"


def save_and_reload(spark: SparkSession, index: TextIndex, root: str, name: str) -> SavedIndex:
    location = save_index(index.to_saved(name), root)
    return load_index_at(spark, location, index.key)


def load_or_build(spark: SparkSession, root: str, key: str, build: Callable[[], TextIndex], name: str) -> SavedIndex:
    """The newest complete saved index under ``root``; when there is none, or
    it cannot be read, build one, save it, and use the saved copy."""
    location = latest_version(spark, root)
    if location is not None:
        try:
            saved = load_index_at(spark, location, key)
            for table in saved.stored():
                table.count()  # reads the footer of every file
            return saved
        except Exception:
            pass
    return save_and_reload(spark, build(), root, name)


def validated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_requests(spark, read_table(spark, tables_dir, "search_requests"))
