"""Parquet tables with atomic commits.

Every write is staged in a hidden directory and then renamed into place::

    reviews/
      _table.json                       schema, properties, and the path of any adopted data
      rows-00000001-00000001/           an append
      rows-00000002-00000002-bronze-7/  an append by micro-batch 7 of the feed "bronze"
      rows-00000003-00000000/           an overwrite of everything from commit 0 onward

Like Spark's own streaming checkpoints, this requires atomic renames and a single writer.
Overwritten data is never deleted here, so running queries can finish; see ``superseded``.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType, StructField, StructType

from platewise.sources.files import SharedPath, TemporaryFolder
from platewise.sources.parquet import (
    conform_to_schema,
    read_external_parquet,
    read_parquet,
    stream_external_parquet,
    stream_parquet,
)

log = logging.getLogger(__name__)

_METADATA_FILE = "_table.json"
_PARTITION_FIELD = StructField("part", LongType())
_COMMIT_NAME_PATTERN = re.compile(
    r"rows-(?P<number>\d+)-(?P<first>\d+)(-(?P<feed>\w+)-(?P<batch>\d+))?"
)


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch of a named stream. Used as the idempotency key for writes."""

    feed: str
    number: int


@dataclass(frozen=True)
class Commit:
    """A completed write. Supersedes any earlier commits numbered ``first`` and above."""

    number: int
    first: int
    location: str
    batch: Batch | None = None


class StoredTable:
    """A Parquet table with atomic commits. See the module docstring for the directory layout."""

    def __init__(self, spark: SparkSession, location: str):
        """Open an existing table."""
        self.spark = spark
        self.path = SharedPath(spark, location)
        metadata = json.loads((self.path / _METADATA_FILE).read_text())
        self.schema = StructType.fromJson(metadata["schema"])
        self.properties = metadata["properties"]
        self.partition_by: str | None = metadata.get("partition_by")
        self._adopted = metadata["adopted"]
        self._identity = metadata.get("identity", "")

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        return SharedPath(spark, f"{location}/{_METADATA_FILE}").exists()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        *,
        adopt: str | None = None,
        properties: Mapping[str, object] | None = None,
        partition_by: str | None = None,
    ) -> StoredTable:
        """Open the table, creating it if it does not exist.

        If ``adopt`` is given, a new table starts with the Parquet data at that path. The files are
        read in place, never copied or modified, and must not change afterwards. An existing table
        must have been created with the same schema and ``properties``.

        ``partition_by`` is a numeric SQL expression used to partition a new table's writes.
        """
        properties = dict(properties or {})
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not cls.exists(spark, location):
            path = SharedPath(spark, location)
            if any(not name.startswith(("_", ".")) for name in path.names()):
                raise ValueError(
                    f"{location} holds other data; adopt it from an empty folder"
                )
            if adopt and cls.exists(spark, adopt):
                raise ValueError(
                    f"{adopt} is a stored table already; write to it directly"
                )
            metadata = {
                "schema": schema.toNullable().jsonValue(),
                "properties": properties,
                "adopted": adopt and SharedPath(spark, adopt).absolute(),
                "partition_by": partition_by,
                "identity": uuid.uuid4().hex[:8],
            }
            with TemporaryFolder(path / "_staging") as staging:
                (staging / _METADATA_FILE).write_text(json.dumps(metadata))
                (staging / _METADATA_FILE).rename(path / _METADATA_FILE)
        table = cls(spark, location)
        if table.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{location} has another schema: {table.schema.simpleString()}"
            )
        if table.properties != properties:
            raise ValueError(
                f"{location} was made with {table.properties}, not {properties}"
            )
        return table

    def history(self) -> list[Commit]:
        """Return all commits, oldest first. Adopted data counts as commit 0."""
        commits = [Commit(0, 0, self._adopted)] if self._adopted else []
        for match in filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self.path.names())
        ):
            batch = Batch(match["feed"], int(match["batch"])) if match["feed"] else None
            location = f"{self.path}/{match.string}"
            commits.append(
                Commit(int(match["number"]), int(match["first"]), location, batch)
            )
        return commits

    def commits(self) -> list[Commit]:
        """Return the active commits that make up the current snapshot, oldest first."""
        return _get_active_commits(self.history())

    def superseded(self) -> list[str]:
        """Return superseded commit directories for a retention job. Excludes adopted data."""
        history = self.history()
        active_commits = set(_get_active_commits(history))
        return [
            commit.location
            for commit in history
            if commit.number and commit not in active_commits
        ]

    def commit_of(self, batch: Batch) -> Commit | None:
        """Return the commit for ``batch``, or None if it has not been committed."""
        return _find_batch_commit(batch, self.history())

    def version(self) -> Batch:
        """Return the current table version as a batch, to make downstream writes idempotent."""
        return Batch(f"from_{self._identity}", _get_last_commit_number(self.history()))

    def last_replacement(self) -> Commit | None:
        return next((c for c in reversed(self.history()) if c.first != c.number), None)

    def read(
        self,
        commits: Iterable[Commit] | None = None,
        partitions: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or only ``commits``. Later writes don't affect the result.

        If the table is partitioned, files outside the given ``partitions`` are pruned.
        """
        commits = self.commits() if commits is None else list(commits)
        managed_paths = [commit.location for commit in commits if commit.number]
        if managed_paths and self.partition_by:
            reader = self.spark.read.schema(
                StructType([*self.schema, _PARTITION_FIELD])
            )
            # Without this option, partition discovery fails across multiple commit directories.
            df = reader.option("ignoreInvalidPartitionPaths", True).parquet(
                *managed_paths
            )
            if partitions is not None:
                df = df.filter(col(_PARTITION_FIELD.name).isin(list(partitions)))
            df = df.select(self.schema.names)
        else:
            df = read_parquet(self.spark, managed_paths, self.schema)
        if len(managed_paths) == len(commits):
            return df
        return read_external_parquet(self.spark, self._adopted, self.schema).union(df)

    def stream(self, after: Commit | None = None) -> DataFrame:
        """Stream all existing and future rows. The table must be append-only.

        Once it has been overwritten, only the appends ``after`` the last overwrite can be streamed.
        """
        if self.last_replacement() != after:
            raise ValueError(
                f"{self.path} is not append-only, so it cannot be read as a stream"
            )
        if after:
            return stream_parquet(
                self.spark,
                f"{self.path}/{_build_later_commits_glob(after)}",
                self.schema,
            )
        return stream_appends(self.spark, str(self.path), self.schema, self._adopted)

    def append(self, df: DataFrame, batch: Batch | None = None) -> Commit:
        """Append rows, matching columns by name."""
        return self.rewrite([], df, batch)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> Commit:
        """Overwrite the table. ``df`` may be derived from its current contents."""
        return self.rewrite(None, df, batch)

    def rewrite(
        self,
        latest_commits: Sequence[Commit] | None,
        df: DataFrame,
        batch: Batch | None = None,
    ) -> Commit:
        """Replace ``latest_commits`` with ``df``, unless ``batch`` is already committed.

        If ``latest_commits`` is None, all commits are replaced.
        """
        history = self.history()
        if batch and (existing_commit := _find_batch_commit(batch, history)):
            log.info("%s holds this batch already", existing_commit.location)
            return existing_commit
        latest_commits = (
            _get_active_commits(history) if latest_commits is None else latest_commits
        )
        number = _get_last_commit_number(history) + 1
        first = latest_commits[0].number if latest_commits else number
        name = f"rows-{number:08}-{first:08}" + (
            f"-{batch.feed}-{batch.number}" if batch else ""
        )
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a feed's name may hold only letters, digits and _: {batch.feed!r}"
            )
        with TemporaryFolder(self.path / "_staging") as staging:
            self._write(conform_to_schema(df, self.schema), f"{staging}/rows")
            if (self.path / f"rows-{number:08}-*").matches_any():
                raise RuntimeError(
                    f"{self.path} was changed by another writer; run the job again"
                )
            (staging / "rows").rename(self.path / name)
        log.info("stored %s/%s", self.path, name)
        return Commit(number, first, f"{self.path}/{name}", batch)

    def _write(self, df: DataFrame, location: str) -> None:
        if not self.partition_by:
            df.write.parquet(location)
            return
        # Rebalance to write one file per small partition while still splitting large ones.
        df = df.withColumn(_PARTITION_FIELD.name, expr(self.partition_by))
        df.hint("rebalance", _PARTITION_FIELD.name).write.parquet(
            location, partitionBy=_PARTITION_FIELD.name
        )


def stream_appends(
    spark: SparkSession, location: str, schema: StructType, adopted: str | None
) -> DataFrame:
    """Stream the ``adopted`` data and a table's appends. The table does not have to exist yet."""
    appends_df = stream_parquet(spark, f"{location}/rows-*", schema)
    return (
        stream_external_parquet(spark, adopted, schema).unionByName(appends_df)
        if adopted
        else appends_df
    )


def overwrite_table(
    df: DataFrame, location: str, version: Batch | None = None
) -> DataFrame:
    """Overwrite the table at ``location`` with ``df``, creating it if needed, and read it back.

    The write is skipped if this source ``version`` has already been committed.
    """
    table = StoredTable.create(df.sparkSession, location, df.schema)
    commit = table.replace(df, version)
    return table.read(None if version else [commit])


def _get_active_commits(history: Iterable[Commit]) -> list[Commit]:
    active_commits: list[Commit] = []
    for commit in history:
        while active_commits and active_commits[-1].number >= commit.first:
            active_commits.pop()
        active_commits.append(commit)
    return active_commits


def _find_batch_commit(batch: Batch, history: Iterable[Commit]) -> Commit | None:
    return next((commit for commit in history if commit.batch == batch), None)


def _get_last_commit_number(history: Sequence[Commit]) -> int:
    return history[-1].number if history else 0


def _build_later_commits_glob(commit: Commit) -> str:
    """Build a glob for later commits, whose numbers are greater at the first differing digit."""
    digits = f"{commit.number:08}"
    patterns = (
        f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
    )
    return "rows-{" + ",".join(patterns) + "}*"
