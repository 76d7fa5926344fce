"""A folder of Parquet tables with atomic, idempotent appends.

Layout under the warehouse root::

    _catalog/<table>/<seq>.json     newest entry names the live data folder
    <table>-<id>/load=<load id>/     one committed append
    <table>-<id>/_pending-<id>/      an append being written (hidden)

An append writes its files into a hidden pending folder and publishes them
with a single directory rename, so readers never see part of an append.  An
append that carries a load id is done at most once: if ``load=<id>`` exists
the append is skipped, which lets a stopped job resume without writing any
row twice.

Surrogate keys come from ranges that appends reserve, so no append reads the
keys stored before it.  A dropped table's files are deleted if this process
made them; :meth:`Warehouse.retired` lists those of earlier processes, which the
owner of the storage removes.  Rows can be erased for good: every file that holds
one is replaced by a file without it.

Required columns are checked inside the write job itself: a NULL raises in
the task, the job aborts and nothing is published.  Dimensions are range
partitioned and sorted by their key before writing, so files hold disjoint,
sorted key ranges and Parquet min/max statistics skip files on key lookups.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.specs import SPECS, TableSpec

#: Keys of one append: row number within its partition, then partition, below the number of the append's range.
_ROW_BITS, _PARTITION_BITS = 26, 17

#: Rows that one stored file holds at most, so that a task can write it again.
_FILE_ROWS = 4_000_000

#: How files are stored: keys that rise evenly and values that repeat from row to row take next to no room.
_FORMAT = {"compression": "zstd", "parquet.writer.version": "v2"}

#: Table folders that this process made and may delete.
_made: set[str] = set()


class _Files:
    """Minimal Hadoop FileSystem access for markers and renames."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def delete(self, p: str) -> None:
        self._fs(p).delete(self._path(p), True)

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(p).listStatus(self._path(p)))

    def write_new(self, p: str, text: str) -> None:
        out = self._fs(p).create(self._path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def reserve(self, folder: str) -> int:
        """The next whole number that nobody has taken in ``folder``, now taken.

        Numbers are taken in order, one small file each, so the next one is
        found without listing them; creating a file fails for all but one.
        """
        def name(n: int) -> str:
            return f"{folder}/{n // 1000:06d}/{n % 1000:03d}"

        low, step = -1, 1
        while self.exists(name(low + step)):
            low, step = low + step, 2 * step
        while step > 1:
            step //= 2
            low += step if self.exists(name(low + step)) else 0
        while True:
            low += 1
            try:
                self.write_new(name(low), "")
                return low
            except Exception:
                if not self.exists(name(low)):
                    raise

    def replace(self, src: str, dst: str) -> None:
        """Put ``src`` in the place of the file ``dst`` in one step."""
        hadoop = self._jvm.org.apache.hadoop.fs
        how = self._gateway.new_array(hadoop.Options.Rename, 1)
        how[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(self._path(dst).toUri(), self._conf).rename(self._path(src), self._path(dst), how)

    def read_text(self, p: str) -> str:
        stream = self._fs(p).open(self._path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()


def _guarded(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the table schema; a NULL in a required column fails the task."""
    cols = []
    for field in spec.schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in spec.required:
            message = F.lit(f"NULL in required column {spec.name}.{field.name}")
            c = F.when(c.isNull(), F.raise_error(message)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


class Warehouse:
    """The warehouse's tables under one root folder (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _Files(spark)

    # -- catalog -----------------------------------------------------------------
    def _entries(self, name: str) -> str:
        return f"{self.root}/_catalog/{name}"

    def _current(self, name: str) -> dict | None:
        names = [n for n in self._files.list_names(self._entries(name)) if n.endswith(".json")]
        if not names:
            return None
        entry = json.loads(self._files.read_text(f"{self._entries(name)}/{names[-1]}"))
        entry["seq"] = int(names[-1].split(".")[0])
        return None if entry.get("dropped") else entry

    def _record(self, name: str, entry: dict) -> None:
        names = [n for n in self._files.list_names(self._entries(name)) if n.endswith(".json")]
        seq = int(names[-1].split(".")[0]) + 1 if names else 0
        self._files.write_new(f"{self._entries(name)}/{seq:08d}.json", json.dumps(entry))

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def create(self, spec: TableSpec) -> None:
        """Create an empty table unless it exists."""
        if self.exists(spec.name):
            return
        self._record(spec.name, {"folder": self._new_folder(spec)})

    def _new_folder(self, spec: TableSpec) -> str:
        folder = f"{spec.name}-{uuid.uuid4().hex[:12]}"
        self._files.mkdirs(f"{self.root}/{folder}")
        _made.add(f"{self.root}/{folder}")
        return folder

    def _folders(self, name: str) -> list[str]:
        """All data folders of a table, of earlier versions too."""
        return [f"{self.root}/{n}" for n in self._files.list_names(self.root) if n.rpartition("-")[0] == name]

    def drop(self, spec: TableSpec) -> None:
        """Remove a table if present, with all of its files that this process made."""
        if self.exists(spec.name):
            self._record(spec.name, {"dropped": True})
        for folder in self._folders(spec.name):
            if folder in _made:
                self._files.delete(folder)

    def retired(self, spec: TableSpec) -> list[str]:
        """Folders that no longer belong to the table: dropped or replaced, and made by an earlier process."""
        entry = self._current(spec.name)
        return [f for f in self._folders(spec.name) if not entry or f != f"{self.root}/{entry['folder']}"]

    def reset(self, specs) -> None:
        """Drop, then re-create, each table: the result is a set of empty tables."""
        for spec in specs:
            self.drop(spec)
        for spec in specs:
            self.create(spec)

    def folder(self, name: str) -> str:
        entry = self._current(name)
        if entry is None:
            raise LookupError(f"table {name} does not exist in {self.root}")
        return f"{self.root}/{entry['folder']}"

    # -- reads ---------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        spec = SPECS[name] if isinstance(name, str) else name
        return (self.spark.read.schema(spec.schema).option("recursiveFileLookup", "true")
                .parquet(self.folder(spec.name)))

    def register_views(self, specs) -> None:
        """Make tables known to SQL by their names in this session; they show what is loaded now."""
        for spec in specs:
            self.table(spec.name).createOrReplaceTempView(spec.name)

    def load(self, name: str, load_id: str) -> DataFrame:
        """The rows of one committed load of a table."""
        spec = SPECS[name]
        return (self.spark.read.schema(spec.schema).option("recursiveFileLookup", "true")
                .parquet(f"{self.folder(name)}/load={load_id}"))

    def before(self, name: str, load_id: str) -> DataFrame:
        """The rows of a table without those of one load."""
        return self.table(name).where(~F.contains(F.col("_metadata.file_path"), F.lit(f"/load={load_id}/")))

    def loads(self, name: str) -> list[str]:
        """Load ids committed to a table, in name order."""
        return [n[len("load="):] for n in self._files.list_names(self.folder(name))
                if n.startswith("load=")]

    def has_load(self, name: str, load_id: str) -> bool:
        return self._files.exists(f"{self.folder(name)}/load={load_id}")

    # -- writes --------------------------------------------------------------------
    def prepare(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """The rows an append would store: keys assigned, schema enforced, sorted."""
        if spec.identity:
            df = df.withColumn(spec.identity, self._new_keys(spec))
        out = _guarded(df, spec)
        if spec.sort_key:
            out = out.repartitionByRange(F.col(spec.sort_key)).sortWithinPartitions(spec.sort_key)
        return out

    def _new_keys(self, spec: TableSpec) -> Column:
        """Keys from a range that no other append gets: a million ranges fit into a BIGINT."""
        start = self._files.reserve(f"{self.root}/_keys/{spec.name}") << (_ROW_BITS + _PARTITION_BITS)
        place = F.monotonically_increasing_id()
        partition, row = F.shiftright(place, 33), place.bitwiseAND(F.lit((1 << 33) - 1))
        fits = (partition < 1 << _PARTITION_BITS) & (row < 1 << _ROW_BITS)
        return F.when(fits, F.lit(start) + F.shiftleft(row, _PARTITION_BITS) + partition).otherwise(F.raise_error(F.lit(
            f"an append to {spec.name} takes at most {1 << _PARTITION_BITS} partitions of {1 << _ROW_BITS} rows")))

    def append(self, spec: TableSpec, df: DataFrame, load_id: str | None = None) -> bool:
        """Append rows atomically; returns False when ``load_id`` was already committed."""
        folder = self.folder(spec.name)
        load_id = load_id or uuid.uuid4().hex
        final = f"{folder}/load={load_id}"
        if self._files.exists(final):
            return False
        pending = f"{folder}/_pending-{uuid.uuid4().hex}"
        try:
            self.prepare(spec, df).write.mode("errorifexists").options(maxRecordsPerFile=_FILE_ROWS, **_FORMAT).parquet(pending)
        except Exception:
            if self._files.exists(pending):
                self._files.delete(pending)
            raise
        if not self._files.rename(pending, final):
            raise RuntimeError(f"could not publish {pending} as {final}")
        return True

    def append_split(self, df: DataFrame, outcome: str, targets: list[tuple[str, TableSpec]],
                     load_id: str) -> None:
        """Append each row to the table its ``outcome`` value names, in one write job.

        ``targets`` pairs outcome values with table specs whose columns are
        disjoint.  Rows are written once, partitioned by outcome, into a hidden
        folder; each outcome's folder is then published as that table's load
        ``load_id`` by a rename.  Required columns are checked only for the
        rows of their table.  Tables that already hold the load are skipped.
        """
        todo = [(value, spec) for value, spec in targets if not self.has_load(spec.name, load_id)]
        if not todo:
            return
        cols = []
        for value, spec in todo:
            mine = F.col(outcome) == F.lit(value)
            for field in spec.schema.fields:
                c = F.when(mine, F.col(field.name).cast(field.dataType))
                if field.name in spec.required:
                    message = F.lit(f"NULL in required column {spec.name}.{field.name}")
                    c = F.when(mine & c.isNull(), F.raise_error(message)).otherwise(c)
                cols.append(c.alias(field.name))
        rows = df.where(F.col(outcome).isin(*[v for v, _ in todo])).select(F.col(outcome), *cols)
        first = self.folder(todo[0][1].name)
        pending = f"{first}/_pending-{uuid.uuid4().hex}"
        try:
            rows.write.mode("errorifexists").options(maxRecordsPerFile=_FILE_ROWS, **_FORMAT).partitionBy(outcome).parquet(pending)
        except Exception:
            if self._files.exists(pending):
                self._files.delete(pending)
            raise
        for value, spec in todo:
            part = f"{pending}/{outcome}={value}"
            final = f"{self.folder(spec.name)}/load={load_id}"
            if not self._files.exists(part):
                self._files.mkdirs(part)
            if not self._files.rename(part, final):
                raise RuntimeError(f"could not publish {part} as {final}")

    def overwrite(self, spec: TableSpec, df: DataFrame, load_id: str | None = None) -> None:
        """Replace a table's contents: a new data folder is filled, then made current."""
        folder = self._new_folder(spec)
        target = f"{self.root}/{folder}"
        pending = f"{target}/_pending-{uuid.uuid4().hex}"
        self.prepare(spec, df).write.mode("errorifexists").options(maxRecordsPerFile=_FILE_ROWS, **_FORMAT).parquet(pending)
        if not self._files.rename(pending, f"{target}/load={load_id or uuid.uuid4().hex}"):
            raise RuntimeError(f"could not publish {pending}")
        self._record(spec.name, {"folder": folder})

    @contextmanager
    def temporary(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df`` as stored rows that are gone afterwards, and that no change of the tables alters."""
        path = f"{self.root}/_temporary-{uuid.uuid4().hex}"
        try:
            df.write.parquet(path)
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            self._files.delete(path)

    def erase(self, spec: TableSpec, column: str, values: DataFrame, spare: str | None = None) -> None:
        """Remove the rows whose ``column`` equals one of ``values`` (one column) from every stored file.

        The load ``spare`` keeps its rows.  Only files that hold such a row are written again, each replaced in one
        step by a file with its other rows; retired versions of the table are
        searched too.  A run that stops part way can be repeated.  Every task gets
        all ``values``, so that no stored row has to move.
        """
        values = F.broadcast(values.toDF(column))
        for folder in self._folders(spec.name):
            found = self._stored(spec, folder).select(column, F.col("_metadata.file_path").alias("path")).join(values, column, "left_semi")
            paths = [r.path for r in found.select("path").distinct().collect() if f"/load={spare}/" not in r.path]
            if not paths:
                continue
            cleaned = f"{self.root}/_cleaned-{uuid.uuid4().hex}"
            with self._open_files(len(paths)):
                self._rest(spec, column, values, paths).write.options(**_FORMAT).partitionBy("_name").parquet(f"{cleaned}/files")
            for number, path in enumerate(paths):
                part = f"{cleaned}/files/_name={path.rpartition('/')[2]}"
                new = self._data_files(part)
                if len(new) != 1:
                    # Several tasks read the file, or none of its rows is left.
                    rows = self._stored(spec, part) if new else self.spark.createDataFrame([], spec.schema)
                    part = f"{cleaned}/whole-{number}"
                    rows = rows.coalesce(1)
                    (rows.sortWithinPartitions(spec.sort_key) if spec.sort_key else rows).write.options(**_FORMAT).parquet(part)
                    new = self._data_files(part)
                self._files.replace(f"{part}/{new[0]}", path)
            self._files.delete(cleaned)

    def _stored(self, spec: TableSpec, *paths: str) -> DataFrame:
        return self.spark.read.schema(spec.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def _data_files(self, folder: str) -> list[str]:
        return [n for n in self._files.list_names(folder) if n.endswith(".parquet")]

    def _rest(self, spec: TableSpec, column: str, values: DataFrame, paths: list[str]) -> DataFrame:
        """The rows of the files ``paths`` without those to be erased, in their order, with the name of their file."""
        name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
        return (self._stored(spec, *paths).withColumn("_name", name).join(values, column, "left_anti")
                .select(*spec.columns, "_name"))

    @contextmanager
    def _open_files(self, most: int) -> Iterator[None]:
        """Let a task write up to ``most`` files side by side, so that it needn't sort its rows by file."""
        setting = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, str(most))
        try:
            yield
        finally:
            self.spark.conf.set(setting, before)

    def row_counts(self, specs) -> DataFrame:
        """One row per table: table_name, row_count."""
        parts = [self.table(s.name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                 .select(F.lit(s.name).alias("table_name"), "row_count") for s in specs]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def publish(df: DataFrame, final: str) -> bool:
    """Write ``df`` as Parquet at ``final`` atomically, once.

    Files are written to a hidden sibling folder and renamed into place;
    returns False (writing nothing) when ``final`` already exists.
    """
    files = _Files(df.sparkSession)
    if files.exists(final):
        return False
    parent, _, name = final.rstrip("/").rpartition("/")
    pending = f"{parent}/_pending-{name}-{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").parquet(pending)
    except Exception:
        if files.exists(pending):
            files.delete(pending)
        raise
    if not files.rename(pending, final):
        raise RuntimeError(f"could not publish {pending} as {final}")
    return True


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, sorted; empty when it does not exist."""
    return _Files(spark).list_names(path)
