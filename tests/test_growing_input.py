"""Jobs on tables that start empty or gain files between runs."""

import os

from pyspark.sql import functions as F

from regional_sales import jobs


def copy_tables(spark, source, folder, slices):
    for name in ("report_pages", "location_options", "sector_pages", "sector_labels"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    slices.write.parquet(f"{folder}/report_slices.parquet")


def test_facts_of_no_slices(spark, sf0001, tmp_path):
    slices = spark.read.parquet(f"{sf0001}/report_slices.parquet")
    copy_tables(spark, sf0001, tmp_path, slices.limit(0))
    assert jobs.clean_sales_facts(spark, str(tmp_path)).count() == 0


def test_stream_takes_in_only_new_files(spark, sf0001, tmp_path):
    slices = spark.read.parquet(f"{sf0001}/report_slices.parquet")
    late = F.col("location_seq") % 2 == 0
    copy_tables(spark, sf0001, tmp_path, slices.where(~late).coalesce(1))
    before = jobs.stream_slice_facts(spark, str(tmp_path)).count()
    slices.where(late).coalesce(1).write.mode("append").parquet(f"{tmp_path}/report_slices.parquet")
    for file in os.listdir(f"{tmp_path}/report_slices.parquet"):
        os.utime(f"{tmp_path}/report_slices.parquet/{file}", (1e9, 1e9))
    after = jobs.stream_slice_facts(spark, str(tmp_path)).count()
    whole = jobs.stream_slice_facts(spark, sf0001).count()
    assert 0 < before < after == whole
