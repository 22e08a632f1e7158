"""Snapshots: sets of tables written to a new location and published at once.

Layout of a snapshot at ``target``::

    target/tables/<table>/<attempt>/part-*.parquet, _SUCCESS
    target/_RUN.json             written first; the parameters of the run
    target/_MANIFEST.json        written last; names one attempt per table

A table attempt is complete when Spark's commit wrote its ``_SUCCESS`` marker.
Readers go through the manifest, so a partly written attempt is never seen.
A stopped run resumes by reusing complete attempts and writing fresh ones for
the rest; nothing already written is deleted or overwritten.

A snapshot also names the tables that it took over unchanged, and for a table of
which only some files changed, the other files, where they lay before.  So it is
complete by itself, and the next run can start from its folder alone.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_MANIFEST.json"
RUN = "_RUN.json"
REPORT = "report_"       # begins the names of what a run reports beside its tables
TABLES_AT_ONCE = 6


class SnapshotExistsError(FileExistsError):
    """The target already holds data."""


class ResumeMismatchError(ValueError):
    """A run is resumed with other parameters than it began with."""


class SnapshotMismatchError(RuntimeError):
    """A written table does not hold what its input holds."""


class SnapshotIncompleteError(RuntimeError):
    """A snapshot is read before it is published."""


class _FS:
    """Thin access to the Hadoop file system of a path, through Spark's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_empty_or_missing(self, path: str) -> bool:
        if not self.exists(path):
            return True
        status = self._fs.getFileStatus(self._p(path))
        return status.isDirectory() and len(self._fs.listStatus(self._p(path))) == 0

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._p(path))
                      if s.isDirectory())

    def qualified(self, path: str) -> str:
        return str(self._fs.makeQualified(self._p(path)).toString())

    def names(self, path: str) -> list[str]:
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._p(path)))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file under a temporary name, then rename it into place."""
        tmp = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
        out = self._fs.create(self._p(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(self._p(tmp), self._p(path)):
            raise OSError(f"could not publish {path}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class Tables(dict):
    """Tables by name, with the files of every table at their location and what the
    snapshot they come from notes for later runs."""

    def __init__(self, tables: Mapping[str, DataFrame] = (), files: Mapping[str, list[str]] | None = None,
                 notes: Mapping | None = None):
        super().__init__(tables)
        self.files = dict(files or {})
        self.notes = dict(notes or {})


def locate_tables(spark: SparkSession, location: str) -> Tables:
    """Where the tables of a folder or of a published snapshot lie; none is read yet."""
    fs, root = _FS(spark, location), location.rstrip("/")
    if fs.exists(f"{root}/{MANIFEST}"):
        manifest = json.loads(fs.read_text(f"{root}/{MANIFEST}"))
        files = {name: [path] if isinstance(path, str) else path for name, path in manifest["tables"].items()}
        return Tables(files={n: f for n, f in files.items() if not n.startswith(REPORT)},
                      notes=manifest.get("notes"))
    if fs.exists(f"{root}/{RUN}"):
        raise SnapshotIncompleteError(f"{location}: the run that writes this snapshot has not ended")
    names = fs.names(root) if fs.exists(root) else []
    return Tables(files={n.removesuffix(".parquet"): [fs.qualified(f"{root}/{n}")]
                         for n in names if n.endswith(".parquet")})


def plain_path(path: str) -> str:
    """A path in one spelling, whether its scheme has one slash or three."""
    return re.sub(r"^(\w+):/+", r"\1:/", unquote(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    return _FS(spark, path).exists(path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs = _FS(spark, path)
    return fs.exists(path) and fs._fs.getFileStatus(fs._p(path)).isFile()


def _table_dir(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/tables/{name}"


class SnapshotWriter:
    """Writes tables of one snapshot and publishes them together.

    ``base`` holds the tables that the run started from; those that it does not
    write are part of the snapshot as they are.
    """

    def __init__(self, spark: SparkSession, target: str, resume: bool = False,
                 meta: Mapping | None = None, base: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.fs = _FS(spark, target)
        self.target = self.fs.qualified(target.rstrip("/"))
        self.meta = dict(meta or {})
        self.base = base if isinstance(base, Tables) else Tables()
        if not resume and not self.fs.is_empty_or_missing(self.target):
            raise SnapshotExistsError(f"{self.target} already holds data")
        run = f"{self.target}/{RUN}"
        if self.fs.exists(run):
            begun = json.loads(self.fs.read_text(run))
            if begun != self.meta:
                raise ResumeMismatchError(f"{self.target} was begun with {begun}, not {self.meta}")
        else:
            self.fs.write_text(run, json.dumps(self.meta, sort_keys=True))
        self.attempts: dict[str, str | list[str]] = {}

    @property
    def published(self) -> bool:
        return self.fs.exists(f"{self.target}/{MANIFEST}")

    def complete_attempt(self, name: str) -> str | None:
        """A fully committed earlier attempt of ``name``, if any."""
        base = _table_dir(self.target, name)
        for attempt in self.fs.list_dirs(base):
            if self.fs.exists(f"{base}/{attempt}/_SUCCESS"):
                return f"{base}/{attempt}"
        return None

    def write(self, name: str, df: DataFrame | Callable[[], DataFrame], beside: Iterable[str] = (),
              save: Callable[[DataFrame, str], object] | None = None) -> str:
        """Write ``name`` unless a complete attempt exists; returns its path.

        ``df`` may be a function, so that an already complete table is not
        even planned.  ``beside`` are files of the table that stay as they are.
        ``save`` writes in another format than Parquet.
        """
        done = self.complete_attempt(name)
        if done is None:
            frame = df() if callable(df) else df
            done = f"{_table_dir(self.target, name)}/attempt-{uuid.uuid4().hex[:12]}"
            if save:
                save(frame, done)
            else:
                frame.write.mode("errorifexists").parquet(done)
        self.attempts[name] = [*beside, done] if beside else done
        return done

    def keep(self, name: str, files: Iterable[str]) -> None:
        """Take a table over unchanged, as one that this run looked at."""
        self.attempts[name] = list(files)

    def publish(self, **notes) -> dict:
        """Make the snapshot visible.  ``notes`` add to those of the snapshot before."""
        manifest = {**self.meta, "tables": {**self.base.files, **self.attempts},
                    "written": sorted(self.attempts), "notes": {**self.base.notes, **notes}}
        self.fs.write_text(f"{self.target}/{MANIFEST}", json.dumps(manifest, sort_keys=True))
        return manifest


def side_by_side(jobs: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs a few at a time, so that small tables need not wait
    for the last task of a large one.  The first error ends the run."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        running = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: job.result() for name, job in running.items()}


def read_files(spark: SparkSession, files: str | Iterable[str]) -> DataFrame:
    return spark.read.parquet(*([files] if isinstance(files, str) else files))


def read_snapshot(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """What the run behind a published snapshot wrote: its tables and reports."""
    manifest = read_manifest(spark, target)
    return {name: read_files(spark, manifest["tables"][name]) for name in manifest["written"]}


def read_manifest(spark: SparkSession, target: str) -> dict:
    return json.loads(_FS(spark, target).read_text(f"{target.rstrip('/')}/{MANIFEST}"))


def _sums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, the row count and the sum of its first column."""
    parts = []
    for name, df in tables.items():
        total = F.sum(F.col(df.columns[0]).cast("decimal(38,0)")).cast("decimal(38,0)")
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count"), total.alias("id_sum"))
                     .select(F.lit(name).alias("table_name"), "row_count", "id_sum"))
    return reduce(DataFrame.unionByName, parts)


def write_snapshot(spark: SparkSession, db: Mapping[str, DataFrame], target: str,
                   names: Iterable[str] | None = None,
                   base: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Write tables unchanged to a new location, read them back, and report
    per table the row count and the sum of the first column as read back.

    The figures are compared with the input's before the snapshot is published;
    a difference raises :class:`SnapshotMismatchError` and publishes nothing.
    An existing non-empty target is refused and left untouched.  Tables of
    ``base`` that are not written are part of the snapshot where they lie.
    """
    writer = SnapshotWriter(spark, target, base=base)
    tables = {name: db[name] for name in (names or list(db))}
    back = {name: spark.read.parquet(writer.write(name, df)) for name, df in tables.items()}
    # One row of figures per table.
    want, got = ({r["table_name"]: tuple(r) for r in _sums(t).collect()} for t in (tables, back))
    wrong = sorted(name for name in want if want[name] != got[name])
    if wrong:
        raise SnapshotMismatchError(f"written tables differ from their input: {', '.join(wrong)}")
    writer.publish()
    return _sums(read_snapshot(spark, target))


def export_lines(lines: DataFrame, target: str) -> str:
    """Write ``(line_no, statement)`` rows as plain text in line order.

    Each part file holds a range of line numbers, and part names follow the
    ranges, so the parts read in name order are the whole script.  Statements are
    unquoted and unescaped.
    """
    (lines.repartitionByRange("line_no").sortWithinPartitions("line_no")
     .select("statement").write.mode("errorifexists").text(target))
    return target
