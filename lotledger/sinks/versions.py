"""Atomic, versioned outputs on plain files.

Every write goes to a new numbered subfolder, which is committed once it has a `_SUCCESS` marker.
Nothing is overwritten or deleted, so after a failed write the previous version is still current.
Each version has the label of the run or batch that wrote it, and a label is committed only once.
This lets an interrupted job resume and makes replaying a batch idempotent.

Concurrent writers to a folder are not supported. Cleaning up old versions is left to its owner.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice, takewhile
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotledger import filesystem

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_LABEL_PATTERN = r"[A-Za-z0-9._-]+"
_VERSION_NAME_PATTERN = re.compile(rf"([0-9]{{8}})-({_LABEL_PATTERN})")


def generate_label(prefix: object = "run") -> str:
    """Generate a unique version label."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


class Version(NamedTuple):
    """One subfolder of a versioned folder."""

    number: int
    label: str
    path: str


class Report(NamedTuple):
    """The result of a job that publishes files: the version's folder and rows describing it."""

    folder: str
    rows: DataFrame


class VersionedFolder:
    """A folder whose current content is its latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def _attempts(self) -> list[Version]:
        names = filesystem.list_child_names(self.spark, self.path)
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, reversed(names)))
        return [
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _is_complete(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{version.path}/{_SUCCESS_MARKER}")

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(self._is_complete, self._attempts())

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.versions(), None)

    def find(self, label: str) -> Version | None:
        """Return the committed version with this label, if any."""
        candidates = (version for version in self._attempts() if version.label == label)
        return next(filter(self._is_complete, candidates), None)

    @contextmanager
    def new_version(self, label: str) -> Iterator[str]:
        """Yield the path of a new version, and commit it when the `with` block succeeds."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label has only letters, digits, '.', '_' and '-': {label!r}"
            )
        number = max((version.number for version in self._attempts()), default=0) + 1
        path = f"{self.path}/{number:08d}-{label}"
        yield path
        if not filesystem.exists(self.spark, f"{path}/{_SUCCESS_MARKER}"):
            filesystem.write_text(self.spark, f"{path}/{_SUCCESS_MARKER}", "")
        logger.info("published %s", path)


class _VersionedTable(VersionedFolder):
    """A Parquet table in a versioned folder. `initial` is its content before the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.initial = initial

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _read(self, versions: Iterable[Version]) -> DataFrame:
        if paths := [version.path for version in versions]:
            return self._scan(*paths)
        return self.empty() if self.initial is None else self.initial

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with this schema. Committing it truncates a snapshot table."""
        return self.spark.sql(
            f"SELECT inline(NULL::array<struct<{self.schema}>>) LIMIT 0"
        )

    def commit(self, df: DataFrame, label: str) -> DataFrame:
        """Write `df` as version `label`, unless it already exists, and return that version."""
        if existing := self.find(label):
            return self._scan(existing.path)
        with self.new_version(label) as path:
            self._write(df.selectExpr(*self.empty().columns), path)
        return self._scan(path)

    def read_version(self, label: str) -> DataFrame:
        """Read the rows committed under `label`."""
        if (version := self.find(label)) is None:
            raise LookupError(f"{self.path} has no version {label}")
        return self._scan(version.path)


class SnapshotTable(_VersionedTable):
    """A table in which each version replaces the previous one. `initial` is never copied in."""

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot or, if the label `before` is committed, the one preceding it."""
        cutoff = self.find(before) if before else None
        candidates = (
            version
            for version in self.versions()
            if not cutoff or version.number < cutoff.number
        )
        return self._read(islice(candidates, 1))

    def update(
        self, label: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Commit `transform(current rows)` as version `label`, unless it exists, and return it."""
        if existing := self.find(label):
            return self._scan(existing.path)
        return self.commit(transform(self.read()), label)


class AppendTable(_VersionedTable):
    """A table in which each version appends rows. `initial` becomes its first version."""

    def commit(self, df: DataFrame, label: str) -> DataFrame:
        """Append `df` as version `label`, unless it already exists, and return that version."""
        if self.initial is not None and self.current() is None:
            super().commit(self.initial, "initial")
        return super().commit(df, label)

    def read(self, after: str | None = None) -> DataFrame:
        """Read all committed versions, or only those newer than the one labelled `after`."""
        committed_names = filesystem.find_subfolders_with_file(
            self.spark, self.path, _SUCCESS_MARKER
        )
        committed = (
            version
            for version in self._attempts()
            if basename(version.path) in committed_names
        )
        return self._read(takewhile(lambda version: version.label != after, committed))


class UpsertTable(_VersionedTable):
    """A keyed merge-on-read table whose upserts write only the changed rows.

    Each version holds one batch of changes. `fold` merges any number of batches into one row per
    key and is applied at read time. The table is compacted every `fold_every` batches.
    """

    _FOLDED = "-folded"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        fold_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.fold = fold
        self.fold_every = fold_every

    def _live_versions(self) -> Iterator[Version]:
        for version in self.versions():
            yield version
            if version.label.endswith(self._FOLDED):
                return

    def commit(self, df: DataFrame, label: str) -> DataFrame:
        """Upsert `df` (one row per key) as version `label`, unless it exists, and return it."""
        changes = super().commit(df, label)
        if len(list(self._live_versions())) > self.fold_every:
            super().commit(self.read(), label + self._FOLDED)
        return changes

    def read(self) -> DataFrame:
        """Read the current state of the table, with one row per key."""
        live_versions = list(self._live_versions())
        return (
            self.fold(self._read(live_versions))
            if len(live_versions) > 1
            else self._read(live_versions)
        )
