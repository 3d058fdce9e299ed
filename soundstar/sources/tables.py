"""Readers for the delivered Parquet tables.

``listen_log`` is the raw listening log (one row per delivered record, in
arrival order), ``song_records`` the song catalog and ``landing_files`` the
raw objects of the landing area (path, modified, body).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def listen_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listen_log")


def listen_log_in_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """The log with its arrival position: (file path, row index in the file).

    Rows arrive in file order and, within a file, in row order; the pair
    ``(_file, _row)`` sorts rows in arrival order without any row moving.
    """
    return read_table(spark, folder, "listen_log").select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_records")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")
