"""Version manifests that list the data folders of a stored table."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from tidyvault.sources.files import HadoopPath

# Maps each Parquet folder to its row count.
Folders = Mapping[str, int]


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a stream. Tables use it as an idempotency key for writes."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """The state of a table after a commit, including each stream's last committed micro-batch."""

    number: int = 0
    folders: Folders = field(default_factory=dict)
    last_id: int | None = None
    last_increments: Mapping[str, tuple[int, Folders]] = field(default_factory=dict)

    def followed_by(
        self,
        retained_folders: Folders,
        added_folders: Folders,
        last_id: int | None = None,
        batch: MicroBatch | None = None,
    ) -> TableVersion:
        """Build the next version from ``retained_folders`` and ``added_folders``."""
        batch_commit = {batch.stream_id: (batch.number, added_folders)} if batch else {}
        return TableVersion(
            number=self.number + 1,
            folders={**retained_folders, **added_folders},
            last_id=max(
                (n for n in (self.last_id, last_id) if n is not None), default=None
            ),
            last_increments={**self.last_increments, **batch_commit},
        )

    def written_by(self, batch: MicroBatch | None) -> Folders | None:
        """Return the folders its stream last added if ``batch`` is already committed, else None."""
        if batch is None or batch.stream_id not in self.last_increments:
            return None
        last_number, folders = self.last_increments[batch.stream_id]
        return folders if batch.number <= last_number else None


class VersionLog:
    """A commit log stored as a folder of consecutively numbered manifests."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen: TableVersion | None = None

    def latest(self) -> TableVersion:
        """Return the latest version, listing the folder only if the cache is empty or stale."""
        if self._seen is None or self._file(self._seen.number + 1).exists():
            latest_path = HadoopPath(self._spark, f"{self._folder}/*.json").last_match()
            fields = (
                json.loads(HadoopPath(self._spark, latest_path).read_text())
                if latest_path
                else {}
            )
            self._seen = TableVersion(**fields)
        return self._seen

    def numbered(self, number: int) -> TableVersion:
        """Load a version by number. Version 0 is the table before its first write."""
        return (
            TableVersion(**json.loads(self._file(number).read_text()))
            if number
            else TableVersion()
        )

    def publish(self, version: TableVersion) -> None:
        """Commit a version, or raise ``FileExistsError`` if another writer has used its number."""
        self._file(version.number).publish_text(json.dumps(asdict(version), indent=1))
        self._seen = version

    def _file(self, number: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/{number:010d}.json")
