"""Versioned Parquet tables that follow the write-audit-publish pattern.

Every write goes to a new folder under ``data/``, and constraint violations are counted during the
write. If there are none, a manifest under ``versions/`` lists the table's current folders.
Rejected or interrupted writes are never visible, and readers always get a consistent snapshot.

Nothing is ever deleted or overwritten. A table expects one writer at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyvault.functions.times import Clock, timestamp_literal, utc_now
from tidyvault.operators.constraints import (
    Constraints,
    ConstraintViolation,
    apply_column_defaults,
    count_duplicate_key_rows,
)
from tidyvault.operators.joins import MAX_BROADCAST_KEYS, split_by_keys
from tidyvault.operators.ordered import add_surrogate_keys
from tidyvault.sources.files import HadoopPath
from tidyvault.sources.parquet import (
    count_rows,
    get_cached_row_count,
    create_local_df,
    table_path,
    cache_row_count,
    write_local_rows,
    write_measured,
)
from tidyvault.sources.schemas import LONG, TableSpec
from tidyvault.sources.scratch import create_scratch_folder
from tidyvault.sources.versions import Folders, MicroBatch, TableVersion, VersionLog

# Beyond this many folders, ``compact`` merges the smaller half. Large folders are not rewritten.
MAX_FOLDERS = 128

# Maps temp view names to table paths, per session.
_views: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


@dataclass(frozen=True, eq=False)
class WriteResult:
    """The written rows (read back from storage), their count and any requested metrics."""

    rows: DataFrame
    row_count: int
    measures: Mapping[str, Any] = field(default_factory=dict)


class AppendResult(NamedTuple):
    """The outcome of an append. Null, existing and duplicate keys count as key violations."""

    offered_count: int
    key_breaches: int
    width_breaches: int
    accepted: bool
    stored_count: int


class StoredTable:
    """A table defined by ``spec`` and stored under ``path``. It is empty until first written."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, clock: Clock = utc_now
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.clock = clock
        self._versions = VersionLog(spark, f"{self.path}/versions")

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        return self._versions.latest()

    def count(self) -> int:
        """Return the row count from the manifest, without scanning the data."""
        return sum(self.version().folders.values())

    def growth_since(self, version_number: int) -> int:
        """Return the net change in row count since the given version."""
        return self.count() - sum(
            self._versions.numbered(version_number).folders.values()
        )

    def next_id(self) -> int:
        """Return the next identity value. Overwriting the table does not reset it."""
        return (self.version().last_id or 0) + 1

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes."""
        return self.read_folders(self.version().folders)

    def view(self, name: str) -> DataFrame:
        """Register the table as temp view ``name``, refreshed on every write in this session."""
        _views.setdefault(self.spark, {})[name] = self.path
        self.read().createOrReplaceTempView(name)
        return self.spark.table(name)

    def read_folders(self, folders: Folders) -> DataFrame:
        """Read the given data folders of a version."""
        return cache_row_count(self._scan(folders), sum(folders.values()))

    def read_for(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a superset of the stored rows that match ``rows`` on non-null ``keys``.

        If ``rows`` is known to be small relative to the table, most other rows are filtered out
        in the scan, so a small append does not shuffle a large table. Ids mostly increase over
        time, so a range filter on them can skip older files entirely.
        """
        stored_df = self.read()
        row_count = get_cached_row_count(rows)
        if row_count is None or row_count > get_cached_row_count(stored_df) // 4:
            return stored_df
        if self.spec.columns[keys[0]] == LONG:
            min_key, max_key = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
            stored_df = stored_df.filter(
                F.col(keys[0]).between(F.lit(min_key), F.lit(max_key))
            )
        return (
            split_by_keys(stored_df, rows, keys)[0]
            if row_count <= MAX_BROADCAST_KEYS
            else stored_df
        )

    def start_from(self, parquet_path: str, *, check: bool = True) -> StoredTable:
        """Initialize a new table from existing Parquet data, which is not copied and must not change.

        Only the primary key is validated, because the jobs rely on it. Disable ``check`` if the
        keys are already known to be unique and non-null.
        """
        if self.version().number:
            raise FileExistsError(f"{self.path} has already been written")
        folder = HadoopPath(self.spark, parquet_path).qualified()
        key = self.spec.constraints.primary_key if check else ()
        constraints = Constraints(primary_key=key, required=key)
        df = self._scan([folder])
        audit_exprs = {"row_count": F.count("*"), **self._audit(constraints)}
        metrics = (
            df.agg(*[c.alias(name) for name, c in audit_exprs.items()]).first().asDict()
        )
        self._refuse_breaches(df, constraints, metrics, keep_existing=False)
        self._publish(
            TableVersion().followed_by(
                {}, {folder: metrics["row_count"]}, metrics["last_id"]
            )
        )
        return self

    def append(
        self,
        rows: DataFrame,
        *,
        id_order: Sequence[str] = (),
        check_keys: bool = True,
        once: MicroBatch | None = None,
    ) -> WriteResult:
        """Append ``rows`` atomically, or raise ``ConstraintViolation`` and append nothing.

        ``id_order`` is a unique sort key for assigning identity values; with it, ``rows`` is read
        several times. Disable ``check_keys`` only if duplicate keys are impossible.
        Replaying the micro-batch given as ``once`` writes nothing and returns its earlier output.
        """
        constraints = (
            self.spec.constraints
            if check_keys
            else self.spec.constraints.without_keys()
        )
        if id_order and constraints.primary_key == (self.spec.identity,):
            constraints = replace(constraints, primary_key=())
        if id_order and count_rows(rows):
            rows = add_surrogate_keys(
                rows, self.spec.identity, id_order, self.next_id()
            )
        elif id_order:
            rows = self.read_folders({})
        self.compact()
        return self._write(rows, constraints, {}, once, keep_existing=True)

    def replace(
        self,
        rows: DataFrame,
        *,
        measures: Mapping[str, Column] | None = None,
        check_keys: bool = True,
        once: MicroBatch | None = None,
    ) -> WriteResult:
        """Overwrite the table with ``rows``, or raise ``ConstraintViolation`` and leave it as is.

        ``rows`` may be derived from this table. ``measures`` are aggregates computed during the
        write. Disable ``check_keys`` only if duplicate keys are impossible.
        """
        constraints = (
            self.spec.constraints
            if check_keys
            else self.spec.constraints.without_keys()
        )
        return self._write(rows, constraints, measures or {}, once, keep_existing=False)

    def record(
        self, entries: Sequence[Mapping[str, Any]], once: MicroBatch | None = None
    ) -> None:
        """Append a few job metadata rows, filling in ids and defaults.

        The rows are validated and written on the driver. No executor is needed, so a failure can
        be logged even when the cluster itself has failed.
        """
        current = self.version()
        if not entries or current.written_by(once) is not None:
            return
        id_col = self.spec.identity
        folder = _new_data_folder_path(current)
        numbered = enumerate(entries, start=(current.last_id or 0) + 1)
        rows = [{id_col: n, **self.spec.defaults, **entry} for n, entry in numbered]
        if violations := Counter(
            n for row in rows for n in self.spec.constraints.breached_by(row)
        ):
            raise ConstraintViolation(self.spec.name, violations, len(rows))
        write_local_rows(self.spark, rows, self.spec.schema, f"{self.path}/{folder}")
        last_id = max(row[id_col] for row in rows)
        self._publish(
            current.followed_by(current.folders, {folder: len(rows)}, last_id, once)
        )

    def clear(self) -> int:
        """Truncate the table and return the number of rows removed."""
        row_count = self.count()
        if row_count:
            self._publish(self.version().followed_by({}, {}))
        return row_count

    def skip_ids(self, last_id: int | None, once: MicroBatch | None = None) -> None:
        """Advance the identity high watermark to ``last_id`` without changing any rows."""
        current = self.version()
        self._publish(current.followed_by(current.folders, {}, last_id, once))

    def compact(self) -> None:
        """Merge the smaller folders if there are too many. ``append`` runs this before writing."""
        current = self.version()
        if len(current.folders) > MAX_FOLDERS:
            by_size = sorted(
                current.folders.items(), key=lambda entry: entry[1], reverse=True
            )
            large = dict(by_size[: MAX_FOLDERS // 2])
            small = dict(by_size[MAX_FOLDERS // 2 :])
            folder = _new_data_folder_path(current)
            metrics = write_measured(
                self._condensed(self._scan(small)), f"{self.path}/{folder}"
            )
            self._publish(current.followed_by(large, {folder: metrics["row_count"]}))

    def _write(
        self,
        rows: DataFrame,
        constraints: Constraints,
        measures: Mapping[str, Column],
        once: MicroBatch | None,
        keep_existing: bool,
    ) -> WriteResult:
        current = self.version()
        if (committed := current.written_by(once)) is not None:
            return WriteResult(self.read_folders(committed), sum(committed.values()))

        folder = _new_data_folder_path(current)
        audit_exprs = self._audit(constraints)
        metrics = write_measured(
            self._conform(rows), f"{self.path}/{folder}", {**audit_exprs, **measures}
        )
        added_folders = {folder: metrics["row_count"]} if metrics["row_count"] else {}
        written_df = self.read_folders(added_folders)
        self._refuse_breaches(written_df, constraints, metrics, keep_existing)

        retained_folders = current.folders if keep_existing else {}
        self._publish(
            current.followed_by(
                retained_folders, added_folders, metrics["last_id"], once
            )
        )
        return WriteResult(
            written_df, metrics["row_count"], {name: metrics[name] for name in measures}
        )

    def _audit(self, constraints: Constraints) -> dict[str, Column]:
        """Build the aggregates that count constraint violations and find the maximum id."""
        exprs = {
            " ".join(name): F.count_if(cond)
            for name, cond in constraints.row_breaches().items()
        }
        width_violations = F.count_if(constraints.too_wide())
        return {**exprs, "too_wide": width_violations, "last_id": self._largest_id()}

    def _refuse_breaches(
        self,
        rows: DataFrame,
        constraints: Constraints,
        metrics: Mapping[str, Any],
        keep_existing: bool,
    ) -> None:
        counts = {name: metrics[" ".join(name)] for name in constraints.row_breaches()}
        for name, key in constraints.keys().items() if metrics["row_count"] else ():
            existing_df = self.read_for(rows, key) if keep_existing else None
            counts[name] = count_duplicate_key_rows(rows, key, existing_df).first()[0]
        if violations := {name: count for name, count in counts.items() if count}:
            raise ConstraintViolation(
                self.spec.name, violations, metrics["row_count"], metrics["too_wide"]
            )

    def _publish(self, version: TableVersion) -> None:
        self._versions.publish(version)
        for name, path in list(_views.get(self.spark, {}).items()):
            if path == self.path:
                self.view(name)

    def _condensed(self, rows: DataFrame) -> DataFrame:
        """Prepare the rows of small folders to be rewritten by compaction."""
        return rows.hint("rebalance")

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Apply column defaults and conform the rows to the table schema."""
        defaults = {name: F.lit(value) for name, value in self.spec.defaults.items()}
        rows = apply_column_defaults(
            rows, defaults | {"created_at": timestamp_literal(self.clock())}
        )
        return rows.select(*self.spec.columns).to(self.spec.schema)

    def _largest_id(self) -> Column:
        return F.max(self.spec.identity or F.lit(None).cast("long"))

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.path}/{name}" if name.startswith("data/") else name
            for name in folders
        ]
        if not paths:
            return create_local_df(self.spark, [], self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(*paths)


def create_scratch_table(
    spark: SparkSession, spec: TableSpec, data_dir: str | None = None
) -> StoredTable:
    """Create a scratch table, optionally seeded from the table of the same name in ``data_dir``."""
    table = StoredTable(spark, f"{create_scratch_folder(spark)}/{spec.name}", spec)
    return (
        table.start_from(table_path(data_dir, spec), check=False) if data_dir else table
    )


def full_refresh(rows: DataFrame, table: StoredTable) -> tuple[int, int]:
    """Overwrite a table; return the number of rows removed and the number loaded."""
    removed_count = table.count()
    return removed_count, table.replace(rows).row_count


def try_append(table: StoredTable, rows: DataFrame, **options: Any) -> AppendResult:
    """Try to append ``rows``, reporting constraint violations in the result instead of raising."""
    try:
        return AppendResult(
            table.append(rows, **options).row_count, 0, 0, True, table.count()
        )
    except ConstraintViolation as error:
        key = ",".join(table.spec.constraints.primary_key)
        key_violations = sum(
            count for (_, column), count in error.breaches.items() if column == key
        )
        return AppendResult(
            error.offered_rows,
            key_violations,
            error.too_wide_rows,
            False,
            table.count(),
        )


def find_unreferenced_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the folders of superseded, rejected or interrupted writes under ``root``, for cleanup.

    Writes that may still be in progress are excluded.
    """
    for log_dir in HadoopPath(spark, f"{root}/{{*,*/*}}/versions").matches():
        table_dir = log_dir.removesuffix("versions")
        latest = VersionLog(spark, log_dir).latest()
        for folder in HadoopPath(spark, f"{table_dir}data/{'[0-9]' * 10}-*").matches():
            name = folder.removeprefix(table_dir)
            target_version = int(name.removeprefix("data/").partition("-")[0])
            if name not in latest.folders and target_version <= latest.number:
                yield folder


def _new_data_folder_path(current: TableVersion) -> str:
    return f"data/{current.number + 1:010d}-{uuid4().hex[:16]}"
