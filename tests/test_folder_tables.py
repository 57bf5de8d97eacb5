"""Tables that are folders of part files, and sources that change or break."""

import os
import shutil

from pyspark.sql import functions as F

from recsift.functions.text import title_case
from recsift.functions.values import parse_iso_timestamp
from recsift.plans import common, education
from recsift.sources.fallback import first_usable


def counts(df):
    return {r["sector"]: r["items"] for r in df.collect()}


def test_a_new_part_file_at_any_depth_changes_the_saved_folder(spark, scratch):
    ids = spark.range(4).select(F.col("id").alias("record_id"), (F.col("id") % 2).alias("part"))
    ids.write.partitionBy("part").parquet(f"{scratch}/policies.parquet")
    before = common.saved_folder(spark, scratch, "education_index")
    assert common.saved_folder(spark, scratch, "education_index") == before
    spark.range(9).write.parquet(f"{scratch}/documents.parquet")  # another table changes nothing
    assert common.saved_folder(spark, scratch, "education_index") == before
    ids.write.mode("append").partitionBy("part").parquet(f"{scratch}/policies.parquet")
    assert common.saved_folder(spark, scratch, "education_index") != before


def test_a_damaged_source_is_skipped(spark, scratch):
    os.makedirs(f"{scratch}/damaged")
    with open(f"{scratch}/damaged/part-0.parquet", "wb") as file:
        file.write(b"PAR1 damaged for this test PAR1")
    found = first_usable([("damaged", lambda: spark.read.schema("id long").parquet(f"{scratch}/damaged")), ("good", lambda: spark.range(1))])
    assert [tuple(r) for r in found.collect()] == [("good", 0)]


def test_title_case_is_stable_and_dates_end_where_they_end(spark):
    row = spark.createDataFrame([("ßeta o'neil", "2020-01-01\n")], "name string, day string")
    once = row.select(title_case("name").alias("name"), parse_iso_timestamp("day").alias("day"))
    assert tuple(once.first()) == ("Sseta O'Neil", None)
    assert once.select(title_case("name")).first()[0] == "Sseta O'Neil"


def test_policy_text_has_no_null_ids(spark, data_root):
    out = education.education_policy_text(spark, f"{data_root}/sf0.01")
    assert out.filter("policy_id is null").isEmpty()
