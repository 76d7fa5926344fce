"""Typed staging of raw JSON: the event log by path list, the catalog by key name.

Each raw record either becomes one typed staging row or is set aside with a
reason:

* ``not_json``: the text is not exactly one complete JSON object (truncated,
  two objects, trailing text, an array or a scalar);
* ``bad_type``: some mapped value cannot convert exactly to its column type.

Spark's JSON readers stop after the first complete value (ignoring trailing
text), read quoted numbers as errors or as text, and cannot tell a whole
number written as 1540919166796.0 from text.  Records are therefore converted
by a strict parser in Python (:mod:`encore.sources.json_records`);
blank records are dropped JVM-side first and inputs arriving in few
partitions are spread over all cores.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.json_records import convert_record, key_types, parse_path
from encore.sources.tables import SONG_FILES

#: Text that holds no record: empty or only JSON white space.
BLANK = r"^[ \t\r\n]*$"

#: Staging events columns, in staging order, with their types.
STAGING_EVENTS = T.StructType([
    T.StructField("artistName", T.StringType()), T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()), T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()), T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()), T.StructField("registration", T.StringType()),
    T.StructField("sessionId", T.IntegerType()), T.StructField("song", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()), T.StructField("userId", T.StringType()),
])

#: Staging songs columns, in staging order, with their types.
STAGING_SONGS = T.StructType([
    T.StructField("song_id", T.StringType()), T.StructField("num_songs", T.IntegerType()),
    T.StructField("title", T.StringType()), T.StructField("artist_name", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()), T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()), T.StructField("artist_id", T.StringType()),
    T.StructField("artist_longitude", T.DoubleType()), T.StructField("artist_location", T.StringType()),
])


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.DoubleType):
        return "double"
    raise TypeError(f"unsupported staging type {dtype}")


def _spread(records: DataFrame) -> DataFrame:
    """Give parsing all cores when the input arrives in fewer partitions than that.

    Large inputs already arrive in many partitions and are left alone.
    """
    spark = records.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        return records.repartition(cores)
    return records


def parse_records(records: DataFrame, text_col: str, fields: list[tuple[str, str, T.DataType]],
                  keep: list[str], numeric_text: str) -> DataFrame:
    """Parse one JSON object per record into typed fields, or a rejection reason.

    ``fields`` lists (column name, JSON path, type) in output order.  Records
    whose text is blank are dropped.  Output: ``keep`` columns, ``reason``
    (NULL for good records) and the typed fields (NULL for rejected records).
    ``numeric_text`` says what text may load into a number column: 'integer'
    accepts only decimal integers, 'decimal' any decimal number that fits.
    """
    steps = [(parse_path(path), _kind(dtype)) for _, path, dtype in fields]
    out_type = T.StructType([T.StructField("reason", T.StringType())]
                            + [T.StructField(name, dtype) for name, _, dtype in fields])

    nothing = [None] * len(steps)

    # Row by row: pandas, Arrow and a batch of their values would take most of a worker's memory.
    @F.udf(out_type, useArrow=False)
    def parse(text: str) -> tuple:
        reason, values = convert_record(text, steps, numeric_text)
        return (reason, *(values or nothing))

    # A filter on the outcome is otherwise moved below the parsing, with a second parser of its own.
    parse = parse.asNondeterministic()
    text = F.col(text_col)
    rows = _spread(records.where(text.isNotNull() & ~text.rlike(BLANK)))
    return (rows.select(*[F.col(k) for k in keep], parse(text).alias("_parsed"))
            .select(*keep, "_parsed.*"))


def event_fields(path_rows: list[tuple[int, str, str]]) -> list[tuple[str, str, T.DataType]]:
    """Bind the n-th path to the n-th staging column, checking the list first."""
    ordered = sorted(path_rows)
    positions = [p for p, _, _ in ordered]
    if positions != list(range(1, len(STAGING_EVENTS.fields) + 1)):
        raise ValueError(f"expected paths for positions 1..{len(STAGING_EVENTS.fields)}, got {positions}")
    return [(field.name, path, field.dataType)
            for field, (_, _, path) in zip(STAGING_EVENTS.fields, ordered)]


def load_event_paths(paths: DataFrame) -> list[tuple[int, str, str]]:
    """The path list is configuration: one row per staging column, read once."""
    return [(r["position"], r["target_column"], r["json_path"])
            for r in paths.select("position", "target_column", "json_path").collect()]


def parse_event_lines(lines: DataFrame, path_rows: list[tuple[int, str, str]]) -> DataFrame:
    """log_lines rows to (file_path, line_no, reason, 18 staging columns)."""
    return parse_records(lines, "line", event_fields(path_rows), ["file_path", "line_no"], "integer")


def parse_bulk_lines(lines: DataFrame, path_rows: list[tuple[int, str, str]]) -> DataFrame:
    """Lines of :func:`read_bulk_log` to (file_path, line, reason, 18 staging columns)."""
    return parse_records(lines, "line", event_fields(path_rows), ["file_path", "line"], "integer")


def parse_song_files(files: DataFrame) -> DataFrame:
    """song_files rows to (path, reason, 10 staging columns), keys matched by name."""
    fields = [(f.name, f"$['{f.name}']", f.dataType) for f in STAGING_SONGS.fields]
    return parse_records(files, "body", fields, ["path"], "decimal")


def log_key_drift(lines: DataFrame, path_rows: list[tuple[int, str, str]]) -> DataFrame:
    """Keys and value types that the raw log carries, with the lines and the first file of each.

    Only lines that are exactly one JSON object count, and only keys at its top
    level.  A key that the path list names is mapped; lines that lack it are
    counted under the type 'missing'.
    """
    mapped = frozenset(parse_path(path)[0] for _, _, path in path_rows)

    @F.pandas_udf("array<struct<key: string, value_type: string>>")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"key": k, "value_type": t} for k, t in key_types(text, mapped)])

    found = (lines.where(F.col("line").isNotNull())
             .select("file_path", F.explode(keys("line")).alias("k")).select("file_path", "k.*"))
    return (found.groupBy("key", "value_type")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("file_path").alias("first_file"))
            .select("key", "value_type", F.col("key").isin(*mapped).alias("mapped"), "lines", "first_file"))


def good_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*STAGING_EVENTS.fieldNames())


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")


def good_songs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*STAGING_SONGS.fieldNames())


def bad_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("path", "reason")


def read_log_files(spark, uri: str) -> DataFrame:
    """Raw log files under ``uri`` (nested folders included) as log_lines rows.

    Each file is read whole and split into numbered lines, so line numbers are
    exact; a single file must fit in one task.
    """
    files = (spark.read.option("recursiveFileLookup", "true").text(uri, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("value")))
    lines = files.select("file_path", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    lines = lines.select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"),
                         F.regexp_replace("line", "\r$", "").alias("line"))
    return lines


def read_bulk_log(spark, uri: str) -> DataFrame:
    """Lines (file_path, line) of one uncompressed log file of any size, read by many tasks.

    Lines end at line feeds only.  A task reads the lines that begin in its
    part of the file, the last one to its end, so that each is read once and whole.
    """
    return spark.read.text(uri, lineSep="\n").select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def read_song_files(spark, uri: str) -> DataFrame:
    """Raw catalog files under ``uri`` (nested folders included) as song_files rows."""
    return (spark.read.option("recursiveFileLookup", "true").text(uri, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")))


__all__ = ["STAGING_EVENTS", "STAGING_SONGS", "SONG_FILES", "parse_records",
           "parse_event_lines", "parse_song_files", "log_key_drift", "good_events", "bad_lines", "good_songs",
           "bad_files", "load_event_paths", "event_fields", "read_log_files",
           "read_bulk_log", "parse_bulk_lines", "read_song_files"]
