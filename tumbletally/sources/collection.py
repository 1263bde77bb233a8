"""The document collection: result documents of all kinds in one folder.

The documents are a Parquet table partitioned by version, kind and write. Each
kind has one current version, which ``<root>/current`` names. Replacing
documents writes a new version first and then names it in a single file, so a
job that dies on the way leaves the collection as it was, and a reader keeps
the documents it started with. Cleaning merges the small files of many inserts
in the same way: it writes them again as a version beside the current one, then
names in one file what that version takes the place of. Replaced folders stay
for the readers that began before, until ``remove_replaced`` deletes them.

Truth and downstream writers never touch each other's files, and each insert
lands in a folder of its own, so a retried one replaces its own output instead
of adding it twice. Stream checkpoints live beside the documents. The schema is
explicit, so an empty collection still reads with its columns.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tumbletally.operators.documents import KINDS, conform, exclusive_kind, latest_per_key, merge_truth, scan_documents
from tumbletally.schemas import DOC_COLUMNS, RESULT_DOCS

NO_KIND = "none"
#: Documents that hold both a downstream and a truth measure.
MIXED = "mixed"
STORED_KINDS = (*KINDS, MIXED, NO_KIND)
CHECKPOINTS = "checkpoints"

_STORED = T.StructType(RESULT_DOCS.fields + [T.StructField(c, T.StringType()) for c in ("version", "kind", "write")])
_CURRENT = T.StructType([T.StructField("turn", T.LongType()), T.StructField("part", T.StringType()),
                         T.StructField("version", T.StringType()), T.StructField("merged", T.ArrayType(T.StringType())),
                         T.StructField("at", T.TimestampType())])
#: Cleaning merges files smaller than half of this and writes files of about this size.
FILE_BYTES = 128 * 1024 * 1024
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass
class _Part:
    """What the collection holds of one kind: its versions without the writes merged into later ones."""

    versions: list[str] = field(default_factory=lambda: ["0"])
    merged: dict[str, datetime | None] = field(default_factory=dict)
    replaced: dict[str, datetime | None] = field(default_factory=dict)


class DocumentCollection:
    """A folder of result documents with insert, scan, truncate and merge operations."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = f"{self.root}/documents"
        self._own_writes: set[str] = set()

    # --- reading -----------------------------------------------------------------------

    def exists(self) -> bool:
        try:
            self.spark.read.schema(_STORED).parquet(self.table).schema
            return True
        except AnalysisException:
            return False

    def create(self) -> DocumentCollection:
        """Create an empty collection unless one is already there."""
        if not self.exists():
            self._write(self.spark.createDataFrame([], _STORED))
        return self

    def read(self) -> DataFrame:
        """All documents, with the twelve document columns."""
        return self._rows(*STORED_KINDS).select(*DOC_COLUMNS)

    def read_write(self, write_id: str) -> DataFrame:
        """The documents of one write."""
        return self._rows(*STORED_KINDS).where(F.col("write") == write_id).select(*DOC_COLUMNS)

    def scan(self, query: str, view: str = "c") -> DataFrame:
        """Run caller-supplied SQL over the collection, registered as the view ``view``."""
        return scan_documents(self.read(), query, view)

    def first(self) -> DataFrame:
        """One document, in no stated order."""
        return self.read().limit(1)

    # --- writing -----------------------------------------------------------------------

    def insert(self, docs: DataFrame, write_id: str | None = None) -> str:
        """Insert documents; existing ones stay untouched, as in a plain insert.

        Rerunning with the same ``write_id`` replaces that write's documents
        instead of adding them again; once cleaning has merged them, they stay
        as they are. Returns the write id.
        """
        write_id = write_id or uuid.uuid4().hex
        _, parts = self._current()
        if any(write_id in part.merged for part in parts.values()):
            return write_id
        self._own_writes.add(write_id)
        version = F.create_map(*[F.lit(x) for kind in STORED_KINDS for x in (kind, parts[kind].versions[0])])[F.col("kind")]
        self._write(self._stored(docs, write_id).withColumn("version", version))
        return write_id

    def overwrite(self, docs: DataFrame) -> None:
        """Replace the whole collection with ``docs``, which may be computed from it."""
        self._replace(STORED_KINDS, docs)

    def replace_kind(self, kind: str, docs: DataFrame) -> None:
        """Replace every document stored under ``kind`` by those of ``docs`` (possibly none)."""
        self._replace((kind,), docs)

    def truncate(self) -> None:
        """Remove every document, keep the collection readable, and start a new
        generation of stream checkpoints for writers into it."""
        self._replace((*STORED_KINDS, CHECKPOINTS), self.spark.createDataFrame([], RESULT_DOCS))

    def generation(self) -> str:
        """Changes with every truncate."""
        return self._current()[1][CHECKPOINTS].versions[0]

    def stream_checkpoint(self, name: str) -> str:
        """Checkpoint folder for a stream writing into this collection; a
        truncate moves every stream to a fresh one."""
        return f"{self.root}/checkpoints/{name}-{self.generation()}"

    # --- maintenance -------------------------------------------------------------------

    def upsert_truth(self, truth_docs: DataFrame) -> None:
        """Merge fresh truth documents so that a rerun replaces instead of duplicating.

        An old document is removed when it holds truth (a device-time or
        send-time m1) and a new document of that kind has the same window
        instant, device and category. Documents with downstream measures only
        are not rewritten, so a stream may go on adding them.
        """
        kinds = [kind for kind in STORED_KINDS if kind != "downstream"]
        self._replace(kinds, merge_truth(self._rows(*kinds).select(*DOC_COLUMNS), truth_docs))

    def compact_latest(self) -> None:
        """Keep only the latest document per kind, window, device and category."""
        self.overwrite(latest_per_key(self.read()))

    def clean(self, file_bytes: int = FILE_BYTES) -> None:
        """Merge small files into files of about ``file_bytes``, sorted by device and window.

        No document changes, and inserts may go on meanwhile. A kind with
        fewer than two small files is left as it is, so a second cleaning
        does nothing. Sorted files and Bloom filters let a reader of one
        device skip most of the data.
        """
        turn, parts = self._current()
        files = self._rows(*STORED_KINDS).select("kind", "write", "_metadata.file_path", "_metadata.file_size").distinct()
        writes = files.groupBy("kind", "write").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes")).where(
            F.col("bytes") < F.col("files") * F.lit(file_bytes // 2)).collect()
        named = []
        for kind in STORED_KINDS:
            small = [w for w in writes if w["kind"] == kind]
            if sum(w["files"] for w in small) > 1:
                version, write_id, ids = uuid.uuid4().hex, uuid.uuid4().hex, [w["write"] for w in small]
                self._own_writes.add(write_id)
                rows = self._rows(kind).where(F.col("write").isin(ids)).withColumns(
                    {"version": F.lit(version), "write": F.lit(write_id)})
                count = math.ceil(sum(w["bytes"] for w in small) / file_bytes)
                self._write(rows.repartitionByRange(count, "di", "wt").sortWithinPartitions("di", "wt"))
                named.append((turn + 1, kind, version, ids, datetime.now(timezone.utc)))
        if named:
            self._name(named)

    def remove_replaced(self, keep: timedelta = timedelta(days=7)) -> int:
        """Delete documents that were replaced or merged more than ``keep`` ago; return how many folders went.

        Readers that began before then must have finished. Only what was
        written through this object is deleted, never what others wrote.
        """
        _, parts = self._current()
        limit, removed = datetime.now(timezone.utc) - keep, 0
        stored = self.spark.read.schema(_STORED).parquet(self.table).select("version", "kind", "write").distinct()
        for r in stored.where(F.col("write").isin(*self._own_writes)).collect():
            part = parts[r["kind"]]
            gone = part.replaced.get(r["version"]) or part.merged.get(r["write"])
            if gone and gone.astimezone(timezone.utc) <= limit:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(
                    f"{self.table}/version={r['version']}/kind={r['kind']}/write={r['write']}")
                removed += path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return removed

    # --- helpers -----------------------------------------------------------------------

    def _current(self) -> tuple[int, dict[str, _Part]]:
        """The latest turn, and what is current of each kind and of the checkpoints."""
        try:
            rows = self.spark.read.schema(_CURRENT).parquet(f"{self.root}/current").orderBy("turn", "version").collect()
        except AnalysisException:
            rows = []
        parts = {part: _Part() for part in (*STORED_KINDS, CHECKPOINTS)}
        for r in rows:
            part = parts[r["part"]]
            if r["merged"] is None:
                replaced = part.replaced | dict.fromkeys(part.versions, r["at"])
                parts[r["part"]] = _Part([r["version"]], replaced=replaced)
            else:
                part.versions.append(r["version"])
                part.merged |= dict.fromkeys(r["merged"], r["at"])
        return max((r["turn"] for r in rows), default=0), parts

    def _rows(self, *kinds: str) -> DataFrame:
        _, parts = self._current()
        current = reduce(or_, [(F.col("kind") == k) & F.col("version").isin(parts[k].versions)
                               & ~F.col("write").isin(list(parts[k].merged)) for k in kinds])
        return self.spark.read.schema(_STORED).parquet(self.table).where(current)

    def _replace(self, parts: tuple[str, ...] | list[str], docs: DataFrame) -> None:
        version, write_id = uuid.uuid4().hex, uuid.uuid4().hex
        self._own_writes.add(write_id)
        stored = self._stored(docs, write_id).where(F.col("kind").isin(*parts))
        self._write(stored.withColumn("version", F.lit(version)))
        turn, _ = self._current()
        self._name([(turn + 1, part, version, None, datetime.now(timezone.utc)) for part in parts])

    def _name(self, rows: list[tuple]) -> None:
        """State in one new file what is current from now on."""
        self.spark.createDataFrame(rows, _CURRENT).coalesce(1).write.mode("append").parquet(f"{self.root}/current")

    def _write(self, stored: DataFrame) -> None:
        """Write documents into the folders of their version, kind and write.

        A task keeps a file open for each kind, so that it need not hold and sort all its documents first.
        """
        conf = stored.sparkSession.conf
        before = conf.get(OPEN_FILES, "0")
        conf.set(OPEN_FILES, str(len(STORED_KINDS)))
        try:
            (stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("parquet.bloom.filter.enabled#di", "true").partitionBy("version", "kind", "write").parquet(self.table))
        finally:
            conf.set(OPEN_FILES, before)

    @staticmethod
    def _stored(docs: DataFrame, write_id: str) -> DataFrame:
        truth = F.coalesce("sm1_inject_devicetime", "sm1_inject_sendtime").isNotNull()
        kind = F.when(F.col("sm1").isNotNull() & truth, MIXED).otherwise(F.coalesce(exclusive_kind(), F.lit(NO_KIND)))
        return conform(docs).select(*DOC_COLUMNS, kind.alias("kind"), F.lit(write_id).alias("write"))
