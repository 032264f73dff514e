"""Structured Streaming jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convoy.sources.schemas import API_REQUESTS
from convoy.sources.tables import table_path


def request_log_files(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """The folder to stream the request log of ``source`` from, and the file names to read there.

    A table may be one file in the source folder or a folder of part files.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source, "api_requests"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path.toString(), None) if files.getFileStatus(path).isDirectory() else (source, path.getName())


def request_log_stream(spark: SparkSession, log_dir: str, file_pattern: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the request log files of ``log_dir`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(API_REQUESTS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(log_dir)
