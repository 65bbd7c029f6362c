"""Parquet tables of the service: raw topic, landed requests, archive, stores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of ``base_dir`` (``<name>.parquet``, a file or a folder)."""
    return spark.read.parquet(table_path(base_dir, name))


def raw_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_topic")


def landed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_requests")


def archive_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_objects")


def gold_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gold_events")


def business_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "business_events")


def summary_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "summary_state")


def group_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "group_offsets")


def schema_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "schema_subjects")



def output_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "output_topics")


def output_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "output_offsets")
