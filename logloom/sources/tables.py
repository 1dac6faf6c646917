"""Load the stored tables by name from a folder of Parquet files.

``<base>/<name>.parquet`` holds each table: ``log_lines`` (one row per
delivered line, redelivered copies included), ``log_files`` (raw files as
stored per machine), ``logind_lines`` (lines of the login
manager), ``log_sources`` (machine registry) and
``user_pseudonyms`` (a dictionary kept from an earlier anonymization).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_lines")


def logind_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "logind_lines")


def log_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_files")


def log_sources(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_sources")


def user_pseudonyms(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_pseudonyms")
