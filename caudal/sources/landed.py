"""Readers of landed files: whitespace-separated index files and JSON API responses.

Feeds fetched over the network are landed as files first; these readers turn a
folder of such files into the tables the parsing jobs take. Each file is read
whole (``wholetext``), so its line numbers are exact, and files spread over
the tasks. The file's modification time stands for the fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """``file_name, fetched_at, line_no, line`` for every line of every text file under ``path``.

    Lines are split on ``\\n``; a trailing carriage return stays on its line,
    and an empty last line after a final newline is not a line.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter=glob).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.regexp_replace("value", r"\n$", "").alias("value"))
    lines = files.select("file_name", "fetched_at", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    return lines.select("file_name", "fetched_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_json_responses(spark: SparkSession, path: str, snapshot_date, glob: str | None = None,
                        http_status: int = 200) -> DataFrame:
    """One response row per landed JSON file: ``response_id, snapshot_date, page, fetched_at,
    http_status, body``.

    Pages are numbered by file name order within the snapshot; the body is
    kept as text so that truncated files are quarantined by the parser rather
    than failing the read.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter=glob).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"))
    # A snapshot has a handful of pages, so numbering them needs no partitioning.
    ranked = files.withColumn("page", F.dense_rank().over(Window.orderBy("file_name")).cast("int"))
    return ranked.select(F.xxhash64("file_name", "fetched_at").alias("response_id"),
                         F.lit(snapshot_date).cast("date").alias("snapshot_date"), "page", "fetched_at",
                         F.lit(http_status).alias("http_status"), "body")
