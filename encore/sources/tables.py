"""Schemas and readers of the staged activity log and song catalog.

Input tables are Parquet, one folder or file per table under a base path.
Readers always pass the schema explicitly so that no job depends on schema
inference and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

#: The staged activity log as stored by the log writer (key names of the log).
PLAY_LOG = T.StructType([
    T.StructField("artist", S), T.StructField("auth", S), T.StructField("firstName", S),
    T.StructField("gender", S), T.StructField("itemInSession", I), T.StructField("lastName", S),
    T.StructField("length", D), T.StructField("level", S), T.StructField("location", S),
    T.StructField("method", S), T.StructField("page", S), T.StructField("registration", D),
    T.StructField("sessionId", I), T.StructField("song", S), T.StructField("status", I),
    T.StructField("ts", L), T.StructField("userAgent", S), T.StructField("userId", S),
])

#: The staged song catalog, one row per catalog record.
SONG_RECORDS = T.StructType([
    T.StructField("song_id", S), T.StructField("num_songs", I), T.StructField("title", S),
    T.StructField("artist_name", S), T.StructField("artist_latitude", D), T.StructField("year", I),
    T.StructField("duration", D), T.StructField("artist_id", S), T.StructField("artist_longitude", D),
    T.StructField("artist_location", S),
])

#: Raw event-log lines: one row per line of a log file.
LOG_LINES = T.StructType([
    T.StructField("file_path", S), T.StructField("line_no", I), T.StructField("line", S),
])

#: Raw catalog files: one row per file.
SONG_FILES = T.StructType([T.StructField("path", S), T.StructField("body", S)])

#: Mapping from log keys to staging columns, by staging position.
EVENT_PATHS = T.StructType([
    T.StructField("position", I), T.StructField("target_column", S), T.StructField("json_path", S),
])

SCHEMAS = {
    "play_log": PLAY_LOG,
    "song_records": SONG_RECORDS,
    "log_lines": LOG_LINES,
    "song_files": SONG_FILES,
    "event_paths": EVENT_PATHS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table by name from a base folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def play_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "play_log")


def song_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "song_records")


def staged_events(spark: SparkSession, base: str) -> DataFrame:
    """play_log viewed as the staging events table (artist becomes artistName)."""
    return play_log(spark, base).withColumnRenamed("artist", "artistName")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of Parquet files.

    A table stored as a folder streams every file added to it; a table stored
    as a single file is picked out of its parent folder by name.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
