"""Queries over files handed to the file-to-topic tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import files
from rillet.plans.common import table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.spread_files(table(spark, tables_dir, "source_files"))


def text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.text_records(_files(spark, tables_dir))


def numbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.numbered_lines(_files(spark, tables_dir))


def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.csv_records(_files(spark, tables_dir)).select("path", "record_no", "fields", "extra")


def json_array_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.json_array_elements(_files(spark, tables_dir)).select("path", "position", "value")


def encode_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.encode_avro(_files(spark, tables_dir))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.ingest_summary(_files(spark, tables_dir))
