"""Layered tables stored as Parquet snapshots with a commit log.

Without a transactional table format, a replace or an upsert must not
overwrite files that readers are using. Each write of a data table therefore
goes to a new snapshot folder, and only after Spark has committed that folder
is one row appended to the table's commit log. Readers always resolve the
newest logged snapshot, so they see either the old or the new table, never a
half-written one. A failed write leaves an unreferenced folder and no log row.

Append-only tables (the audit log) use Spark's append mode directly: each
append job commits its files atomically.

Tables are also registered in the session catalog as ``layer.table`` with
their table comment and column comments, so ``spark.table`` works; the commit
log stays the source of truth and survives a restarted application.

One writer per table is assumed, as with any scheduled batch job. Commit
entries are small JSON files written from the driver and published by a
rename; for storage pyarrow cannot open, they are written by Spark instead.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from marktide.operators.changes import with_changes
from marktide.operators.dedupe import keep_first

#: Compression of all table files: tables are written once and read several times, and a third smaller than by default.
CODEC = "zstd"

_LOG_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("snapshot", StringType(), False),
        StructField("committed_at", TimestampType(), False),
        StructField("operation", StringType(), False),
        StructField("comment", StringType(), True),
    ]
)


def _arrow_fs(root: str):
    """A pyarrow filesystem and bare path for ``root``, or None when pyarrow cannot open it."""
    try:
        import pyarrow.fs as pafs

        if root.startswith("file:"):
            return pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
        if root.startswith("/"):
            return pafs.LocalFileSystem(), root
        uri = "s3://" + root[len("s3a://"):] if root.startswith("s3a://") else root
        return pafs.FileSystem.from_uri(uri)
    except Exception:
        return None


def _fs_path(uri: str) -> str:
    """The path pyarrow expects for a file URI reported by Spark."""
    from urllib.parse import unquote, urlparse

    parsed = urlparse(uri)
    if parsed.scheme in ("", "file", "hdfs", "viewfs"):
        return unquote(parsed.path)
    return unquote(parsed.netloc + parsed.path)


@dataclass(frozen=True)
class Snapshot:
    """A committed table version.

    A plain snapshot is one folder (``path``). A partitioned snapshot maps each
    partition folder name (``column=value``) to the version folder holding it,
    so a commit can replace some partitions and keep the others in place.
    """

    version: int
    path: str
    parts: dict[str, str] | None = None
    partition_by: str | None = None
    schema_json: str | None = None
    written: dict[str, int] | None = None
    #: Folders of changes on top of ``path``, oldest first, and the columns that identify a row in them.
    changes: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    #: Set if the folder can hold several rows of a key: the SQL expression whose greatest value tells which one counts.
    place: str | None = None
    #: Set if only one of several keys counts in the end: the columns that these keys share, and the expression that decides.
    group: tuple[str, ...] = ()
    group_place: str | None = None


#: Columns that rows added by :meth:`Lakehouse.add_candidates` may carry beside those of the table: the value
#: that decides between rows of a key, and whether the row says that the table has none.
PLACE, GONE = "__place", "__gone"
_CHANGE_NO = "__change_no"

# Characters Spark escapes in partition folder names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_dir(column: str, value) -> str:
    """The folder name Spark gives the partition holding ``value``."""
    if value is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    escaped = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 32 else ch for ch in text)
    return f"{column}={escaped}"


def in_partitions(column: str, values: list) -> Column:
    """Predicate selecting the partitions of ``values`` (NULL included when listed)."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def with_column_comments(df: DataFrame, comments: dict[str, str] | None) -> DataFrame:
    """Set each column's comment as field metadata; they travel with the files.

    Columns without an entry lose any comment inherited from an upstream table.
    """
    comments = comments or {}
    for field in df.schema.fields:
        meta = {k: v for k, v in field.metadata.items() if k != "comment"}
        if field.name in comments:
            meta["comment"] = comments[field.name]
        if meta != field.metadata:
            df = df.withMetadata(field.name, meta)
    return df


def greatest_first(rows: DataFrame, place: str) -> list[Column]:
    """Order by the SQL expression ``place``, greatest first.

    A struct is compared field by field. As one value it would be built for every
    row, and sorted and shuffled beside the columns that it repeats.
    """
    value = F.expr(place)
    kind = rows.select(value.alias("place")).schema["place"].dataType
    if not isinstance(kind, StructType):
        return [value.desc()]
    return [value[name].desc_nulls_last() for name in kind.fieldNames()]


class Lakehouse:
    """The bronze, silver, gold and audit tables of one deployment under ``root``."""

    #: A partitioned table spread over more version folders than this is
    #: rewritten into one, so reads stay a handful of scans.
    max_folders = 16

    def __init__(self, spark: SparkSession, root: str, register: bool = True, new: bool = False):
        """Open the tables under ``root``; ``new=True`` says the folder was just created empty."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        self._snapshots: dict[str, Snapshot] = {}
        self._loaded = new
        self._appendable: set[str] = set()
        self._new = new
        self._databases: set[str] = set()
        self._fs = _arrow_fs(self.root)

    # --- locations -----------------------------------------------------
    def location(self, name: str) -> str:
        layer, table = name.split(".")
        return f"{self.root}/{layer}/{table}"

    def _log(self, name: str) -> str:
        return f"{self.location(name)}/_commits"

    # --- reading ---------------------------------------------------------
    def refresh(self) -> None:
        """Read the commit logs of all data tables."""
        self._snapshots = {}
        rows = self._list_commits() if self._fs else self._scan_commits()
        for layer, table, entry in rows:
            name = f"{layer}.{table}"
            current = self._snapshots.get(name)
            if current is None or int(entry["version"]) > current.version:
                self._snapshots[name] = Snapshot(
                    int(entry["version"]),
                    f"{self.location(name)}/{entry['snapshot']}",
                    entry.get("parts"),
                    entry.get("partition_by"),
                    entry.get("schema"),
                    entry.get("written"),
                    tuple(entry.get("changes", ())),
                    tuple(entry.get("keys", ())),
                    entry.get("place"),
                    tuple(entry.get("group", ())),
                    entry.get("group_place"),
                )
        self._loaded = True

    def _list_commits(self) -> list[tuple[str, str, dict]]:
        """Commit entries found by listing layer, table and commit folders only.

        Snapshot folders are never listed, so the cost does not grow with the
        number of data files.
        """
        import pyarrow.fs as pafs

        fs, base = self._fs

        def dirs(path: str) -> list[str]:
            # a missing folder has no tables; any other storage error stops the caller
            infos = fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
            return [i.path for i in infos if i.type == pafs.FileType.Directory]

        rows = []
        for layer_dir in dirs(base):
            for table_dir in dirs(layer_dir):
                log = f"{table_dir}/_commits"
                infos = fs.get_file_info(pafs.FileSelector(log, allow_not_found=True))
                entries = [i for i in infos if i.type == pafs.FileType.File and i.base_name.endswith(".json")
                           and not i.base_name.startswith(".")]
                if not entries:
                    continue
                newest = max(entries, key=lambda i: i.base_name)
                with fs.open_input_stream(newest.path) as handle:
                    entry = json.loads(handle.read().decode("utf-8"))
                layer, table = layer_dir.rstrip("/").rsplit("/", 1)[-1], table_dir.rstrip("/").rsplit("/", 1)[-1]
                rows.append((layer, table, entry))
        return rows

    def _scan_commits(self) -> list[tuple[str, str, dict]]:
        try:
            logs = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/*/*/_commits")
            pattern = r"([^/]+)/([^/]+)/_commits/[^/]+$"
            return [
                (r["layer"], r["table"], {"version": r["version"], "snapshot": r["snapshot"]})
                for r in logs.select(
                    F.regexp_extract(F.col("_metadata.file_path"), pattern, 1).alias("layer"),
                    F.regexp_extract(F.col("_metadata.file_path"), pattern, 2).alias("table"),
                    "version",
                    "snapshot",
                ).collect()
            ]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def snapshot(self, name: str) -> Snapshot | None:
        """The newest committed snapshot of a data table, or None."""
        if not self._loaded:
            self.refresh()
        return self._snapshots.get(name)

    def exists(self, name: str) -> bool:
        return self.snapshot(name) is not None

    def read(self, name: str) -> DataFrame:
        """Full scan of a data table's current snapshot."""
        snap = self.snapshot(name)
        if snap is None:
            raise LookupError(f"table {name} has not been written under {self.root}")
        if snap.parts is None:
            stored = self.spark.read.parquet(snap.path)
            if snap.place:
                best = keep_first(stored, snap.keys, greatest_first(stored, snap.place))
                best = (best.where(f"NOT {GONE}") if GONE in best.columns else best).drop(PLACE, GONE)
                return keep_first(best, snap.group, greatest_first(best, snap.group_place)) if snap.group else best
            return self._with_changes(name, stored, snap) if snap.changes else stored
        schema = StructType.fromJson(json.loads(snap.schema_json))
        by_folder: dict[str, list[str]] = {}
        for part, folder in snap.parts.items():
            by_folder.setdefault(folder, []).append(part)
        written = snap.written or {}
        frames = []
        for folder, parts in sorted(by_folder.items()):
            base = f"{self.location(name)}/{folder}"
            # A folder whose partitions are all current is read from its root.
            paths = [base] if written.get(folder) == len(parts) else [f"{base}/{part}" for part in sorted(parts)]
            reader = self.spark.read.option("basePath", base).schema(schema)
            frames.append(reader.parquet(*paths).select(*schema.fieldNames()))
        if not frames:
            return self.spark.createDataFrame([], schema)
        return reduce(lambda a, b: a.unionByName(b), frames)

    def _with_changes(self, name: str, stored: DataFrame, snap: Snapshot) -> DataFrame:
        """The stored rows that no change names, and the latest change of each key unless it is a deletion."""
        folders = [f"{self.location(name)}/{folder}" for folder in snap.changes]
        changes = self.spark.read.parquet(*folders)
        if len(folders) > 1:
            changes = keep_first(changes, snap.keys, [F.desc(_CHANGE_NO)])
        return with_changes(stored, changes, snap.keys)

    def partitioned_by(self, name: str) -> str | None:
        snap = self.snapshot(name)
        return snap.partition_by if snap is not None and snap.parts is not None else None

    def history(self, name: str) -> DataFrame:
        """The commit log of a data table."""
        if self._fs:
            return self.spark.read.schema(_LOG_SCHEMA).json(self._log(name))
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log(name))

    # --- writing ---------------------------------------------------------
    def commit(
        self,
        df: DataFrame,
        name: str,
        comment: str | None = None,
        column_comments: dict[str, str] | None = None,
        operation: str = "replace",
        partitions: int | None = None,
    ) -> Snapshot:
        """Write ``df`` as the table's next snapshot and make it current."""
        current = self.snapshot(name)
        version = (current.version if current else 0) + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location(name)}/{folder}"
        out = with_column_comments(df, column_comments)
        if partitions is not None:
            out = out.coalesce(partitions)
        out.write.option("compression", CODEC).mode("errorifexists").parquet(path)
        self._log_commit(name, version, folder, operation, comment)
        snap = Snapshot(version, path)
        self._snapshots[name] = snap
        if self.register:
            self._register(name, path, comment, out.schema)
        return snap

    def add_candidates(
        self,
        rows: DataFrame,
        name: str,
        keys: Sequence[str],
        place: str,
        comment: str | None = None,
        column_comments: dict[str, str] | None = None,
        group: Sequence[str] = (),
        group_place: str | None = None,
    ) -> None:
        """Upsert ``rows`` by adding them to the table's files, whatever its size.

        Readers see, for every key, the row with the greatest ``place``, so rows can
        come in any order and more than once. With ``group``, they see of the keys
        that share these columns only the one with the greatest ``group_place``; a key
        whose row is marked GONE leaves that to the others. The table must be new or
        have been written by this method; see :meth:`takes_candidates`.
        """
        current, out = self.snapshot(name), with_column_comments(rows, column_comments)
        if current is not None:
            out.write.option("compression", CODEC).mode("append").parquet(current.path)
            return
        folder = f"v{1:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location(name)}/{folder}"
        out.write.option("compression", CODEC).mode("errorifexists").parquet(path)
        how = {"keys": tuple(keys), "place": place, "group": tuple(group), "group_place": group_place}
        self._log_commit(name, 1, folder, "upsert", comment, how)
        self._snapshots[name] = Snapshot(1, path, **how)

    def takes_candidates(self, name: str) -> bool:
        """Whether :meth:`add_candidates` can write the table; storage without full commit entries has no such tables."""
        current = self.snapshot(name)
        return self._fs is not None and (current is None or current.place is not None)

    def apply_changes(self, changes: DataFrame, name: str, keys: Sequence[str], comment: str | None = None) -> DataFrame:
        """Write only changed rows (see :mod:`marktide.operators.changes`) as the table's next version.

        The stored rows stay where they are; readers lay the changes over them
        until the next replacement or compaction folds them in. Returns the
        changes as stored.
        """
        folder = self.stage_changes(changes, name)
        self.publish_changes(name, folder, keys, comment)
        return self.staged_changes(name, folder)

    def stage_changes(self, changes: DataFrame, name: str) -> str:
        """Write changed rows without making them part of the table; returns their folder."""
        current = self.snapshot(name)
        if current is None or current.parts is not None:
            raise ValueError(f"{name} cannot take changes: it is missing or partitioned")
        if current.place:  # from here on, changes are laid over one row per key
            current = self.commit(self.read(name), name, self._comment_of(name), self._comments_of(name), "rebase")
        version = current.version + 1
        folder = f"c{version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location(name)}/{folder}"
        changes.withColumn(_CHANGE_NO, F.lit(version).cast("long")).write.option("compression", CODEC).mode("errorifexists").parquet(path)
        return folder

    def staged_changes(self, name: str, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location(name)}/{folder}").drop(_CHANGE_NO)

    def publish_changes(self, name: str, folder: str, keys: Sequence[str], comment: str | None = None) -> None:
        """Make staged changes the table's next version."""
        current = self.snapshot(name)
        version = current.version + 1
        folders = (*current.changes, folder)
        base = current.path.rsplit("/", 1)[-1]
        self._log_commit(name, version, base, "change", comment, {"changes": folders, "keys": list(keys)})
        self._snapshots[name] = Snapshot(version, current.path, changes=folders, keys=tuple(keys))
        if self.register:
            # as for partitioned tables: read through the store
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _log_commit(
        self, name: str, version: int, folder: str, operation: str, comment: str | None, extra: dict | None = None
    ) -> None:
        """Record a committed snapshot: one small entry, published by a rename."""
        committed_at = datetime.now(timezone.utc)
        if self._fs:
            fs, base = self._fs
            layer, table = name.split(".")
            log = f"{base}/{layer}/{table}/_commits"
            fs.create_dir(log, recursive=True)
            entry = {
                "version": version,
                "snapshot": folder,
                "committed_at": committed_at.isoformat(),
                "operation": operation,
                "comment": comment,
                **(extra or {}),
            }
            staged = f"{log}/.{version:08d}.json.{uuid.uuid4().hex[:8]}"
            with fs.open_output_stream(staged) as out:
                out.write(json.dumps(entry).encode("utf-8"))
            fs.move(staged, f"{log}/{version:08d}.json")
            return
        entry = self.spark.createDataFrame([(version, folder, committed_at, operation, comment)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log(name))

    def replace(
        self,
        df: DataFrame,
        name: str,
        comment: str | None = None,
        column_comments: dict[str, str] | None = None,
    ) -> Snapshot:
        """Replace data and schema, then reapply comments."""
        return self.commit(df, name, comment, column_comments, operation="replace")

    def commit_partitions(
        self,
        df: DataFrame,
        name: str,
        column: str,
        replaced: list | None = None,
        comment: str | None = None,
        column_comments: dict[str, str] | None = None,
        operation: str = "refresh",
    ) -> Snapshot:
        """Write ``df`` partitioned by ``column`` as the table's next snapshot.

        With ``replaced`` (a list of partition values), ``df`` holds the new
        content of exactly those partitions: they are written to a new
        version folder and every other partition stays where it is, so a
        commit costs the partitions it touches, not the table. Without it,
        ``df`` is the whole table. Readers switch over only when the commit
        entry is published. When the store cannot record partition maps, or
        the current snapshot is not partitioned by ``column``, the whole table
        is written instead.
        """
        current = self.snapshot(name)
        out = with_column_comments(df, column_comments).select(*df.columns)
        partial = replaced is not None and current is not None and current.parts is not None
        partial = partial and current.partition_by == column
        if not self._fs:
            table = out
            if partial:
                table = self.read(name).where(~in_partitions(column, replaced)).unionByName(out)
            return self.commit(table, name, comment, None, operation)
        if replaced is not None and not partial:
            raise ValueError(f"{name} is not partitioned by {column}; write the whole table first")
        version = (current.version if current else 0) + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location(name)}/{folder}"
        # Cluster rows by partition before writing so each partition gets few
        # files; adaptive execution splits a hot partition and merges small ones.
        out.hint("rebalance", column).write.option("compression", CODEC).mode("errorifexists").partitionBy(column).parquet(path)
        fs, _ = self._fs
        import pyarrow.fs as pafs

        written = [
            info.base_name
            for info in fs.get_file_info(pafs.FileSelector(_fs_path(path), allow_not_found=True))
            if info.type == pafs.FileType.Directory and info.base_name.startswith(f"{column}=")
        ]
        parts = {} if not partial else {
            d: f for d, f in current.parts.items() if d not in {partition_dir(column, v) for v in replaced}
        }
        parts.update({d: folder for d in written})
        counts = {f: n for f, n in ((current.written or {}) if partial else {}).items() if f in parts.values()}
        counts[folder] = len(written)
        extra = {"parts": parts, "partition_by": column, "schema": out.schema.json(), "written": counts}
        self._log_commit(name, version, folder, operation, comment, extra)
        snap = Snapshot(version, path, parts, column, out.schema.json(), counts)
        self._snapshots[name] = snap
        if self.register:
            # A partitioned table spans several folders; it is read through
            # the store, and a catalog entry for an older snapshot is dropped.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if partial and len(set(parts.values())) > self.max_folders:
            return self.commit_partitions(self.read(name), name, column, None, comment, column_comments, "rebase")
        return snap

    def _register(self, name: str, path: str, comment: str | None, schema: StructType | None = None) -> None:
        layer = name.split(".")[0]
        if layer not in self._databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
            self._databases.add(layer)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema, description=comment or "")

    # --- append-only tables ------------------------------------------------
    def append_location(self, name: str) -> str:
        return f"{self.location(name)}/data"

    def ensure_append_table(self, name: str, schema: StructType, comment: str | None = None) -> None:
        """Create an append-only table with a declared schema if it is missing."""
        if name in self._appendable:
            return
        exists = False
        if not self._new:
            try:
                self.spark.read.schema(schema).parquet(self.append_location(name)).schema
                exists = True
            except AnalysisException:
                exists = False
        if not exists:
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.append_location(name))
            self._log_commit(name, 1, "data", "create", comment)
        self._appendable.add(name)
        if self.register:
            layer = name.split(".")[0]
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(
                name, path=self.append_location(name), source="parquet", schema=schema, description=comment or ""
            )

    def append(self, df: DataFrame, name: str, schema: StructType) -> None:
        """Append rows to an append-only table in one write job."""
        self.ensure_append_table(name, schema)
        df.select([F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields]).write.mode("append").parquet(
            self.append_location(name)
        )

    def read_appended(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.append_location(name))

    # --- maintenance -------------------------------------------------------
    def file_stats(self, name: str) -> dict[str, int]:
        """Rows, data files and bytes of the current snapshot.

        Files and bytes come from the file listing; rows from a count that
        Parquet answers from file footers.
        """
        df = self.read(name)
        files = [f for f in df.inputFiles() if not f.rsplit("/", 1)[-1].startswith(("_", "."))]
        size = None
        if self._fs:
            fs, _ = self._fs
            local = [_fs_path(f) for f in files]
            try:
                size = sum(info.size for info in fs.get_file_info(local))
            except OSError:
                size = None
        if size is None:
            size = df.select(F.col("_metadata.file_path"), F.col("_metadata.file_size")).distinct().agg(
                F.coalesce(F.sum("file_size"), F.lit(0))
            ).first()[0]
        return {"rows": df.count(), "files": len(files), "bytes": int(size)}

    def compact(self, name: str, target_file_bytes: int = 128 * 1024 * 1024) -> dict[str, int]:
        """Rewrite the current snapshot into files of about ``target_file_bytes``.

        Rows are unchanged; readers switch to the new snapshot only once it is
        fully written. Returns the row and file counts before and after.
        """
        before = self.file_stats(name)
        files_after = max(1, min(before["files"], math.ceil(before["bytes"] / max(1, target_file_bytes))))
        comment = self._comment_of(name)
        # The scan already packs small files into read partitions; coalescing
        # merges them without a shuffle.
        rows, column = self.read(name), self.partitioned_by(name)
        comments = self._comments_of(name)
        if column:
            self.commit_partitions(rows, name, column, None, comment, comments, "compact")
        else:
            self.commit(rows, name, comment, comments, operation="compact", partitions=files_after)
        after = self.file_stats(name)
        return {
            "rows_before": before["rows"],
            "rows_after": after["rows"],
            "files_before": before["files"],
            "files_after": after["files"],
        }

    def describe(self, name: str) -> list[tuple[str, str, str | None, str | None]]:
        """Name, type, table description and own description of each column, as stored with the table."""
        if name not in self._appendable and self.exists(name):
            schema = self.read(name).schema
        else:
            schema = self.spark.read.parquet(self.append_location(name)).schema
        comment = self._comment_of(name)
        return [(f.name, f.dataType.simpleString(), comment, f.metadata.get("comment")) for f in schema.fields]

    def _comments_of(self, name: str) -> dict[str, str]:
        return {f.name: f.metadata["comment"] for f in self.read(name).schema.fields if "comment" in f.metadata}

    def _comment_of(self, name: str) -> str | None:
        row = self.history(name).orderBy(F.desc("version")).select("comment").first()
        return row["comment"] if row else None
