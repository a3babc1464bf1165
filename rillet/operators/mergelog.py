"""Merge-on-read tables: apply batches once, read the merged state.

A merge log is a folder of batches. ``append`` writes one batch under its
batch id, in a new attempt folder that Spark's committer marks with
``_SUCCESS`` only when the whole write succeeded. A batch id that already has
a committed attempt is skipped, so a replayed batch (a restarted stream, a
retried job) changes nothing, and a failed attempt is simply ignored. The
current table is the caller's merge (for example latest version per key)
over every committed batch, so it does not depend on the order or the
grouping in which batches arrived, and writing a batch costs only the batch.

Nothing is ever deleted: old attempts stay for the owner's retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Parts (snapshot plus uncovered batches) a log may hold before it is folded.
DEFAULT_MAX_PARTS = 64
BATCH_PREFIX = "batch="
SNAPSHOT_PREFIX = "snapshot="
SUCCESS_MARKER = "_SUCCESS"
COVERED_FILE = "_covered"


class MergeLog:
    """A folder of committed batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed_attempt(self, batch_dir) -> str | None:
        if not self._fs.exists(batch_dir):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(batch_dir) if s.isDirectory())
        for name in names:
            if self._fs.exists(self._Path(self._Path(batch_dir, name), SUCCESS_MARKER)):
                return name
        return None

    def committed(self, skip: set[str] | None = None) -> dict[str, str]:
        """batch id -> path of its committed attempt; ids in ``skip`` (already
        covered by a snapshot) are not probed."""
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return {}
        found = {}
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(BATCH_PREFIX):
                if skip and name[len(BATCH_PREFIX):] in skip:
                    continue
                attempt = self._committed_attempt(status.getPath())
                if attempt:
                    found[name[len(BATCH_PREFIX):]] = f"{self.root}/{name}/{attempt}"
        return found

    def append(self, batch_id: str | int, batch: DataFrame) -> bool:
        """Write ``batch`` under ``batch_id`` unless that id is already committed.

        Returns True when written, False when it was a replay.
        """
        batch_dir = self._Path(f"{self.root}/{BATCH_PREFIX}{batch_id}")
        if self._committed_attempt(batch_dir):
            return False
        attempt = f"{self.root}/{BATCH_PREFIX}{batch_id}/attempt-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(attempt)
        return True

    def _snapshot(self) -> tuple[str, set[str]] | None:
        """Newest complete snapshot: (path, covered batch ids)."""
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(root)
                       if s.isDirectory() and s.getPath().getName().startswith(SNAPSHOT_PREFIX))
        for name in reversed(names):
            path = self._Path(self.root + "/" + name)
            covered = self._Path(path, COVERED_FILE)
            if self._fs.exists(self._Path(path, SUCCESS_MARKER)) and self._fs.exists(covered):
                stream = self._fs.open(covered)
                try:
                    text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                        stream, "UTF-8")
                finally:
                    stream.close()
                return f"{self.root}/{name}", {b for b in text.split("\n") if b}
        return None

    def _read(self, schema, snapshot, committed: dict[str, str]) -> DataFrame:
        covered = snapshot[1] if snapshot else set()
        paths = sorted(p for b, p in committed.items() if b not in covered)
        if snapshot:
            paths.insert(0, snapshot[0])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, schema) -> DataFrame:
        """The newest snapshot (if any) and every committed batch it does not cover."""
        snapshot = self._snapshot()
        return self._read(schema, snapshot, self.committed(snapshot[1] if snapshot else None))

    def part_count(self) -> int:
        """How many committed parts (snapshot and uncovered batches) a read returns.

        With at most one part there is nothing to merge across parts, so
        callers may skip their merge step.
        """
        snapshot = self._snapshot()
        covered = snapshot[1] if snapshot else set()
        return (1 if snapshot else 0) + sum(1 for b in self.committed(covered) if b not in covered)

    def compact(self, schema, merge) -> str:
        """Write ``merge(read(schema))`` as a new snapshot covering exactly the
        batches it read; return its path. Nothing is deleted."""
        snapshot = self._snapshot()
        committed = self.committed(snapshot[1] if snapshot else None)
        covered = (set(snapshot[1]) if snapshot else set()) | set(committed)
        path = f"{self.root}/{SNAPSHOT_PREFIX}{len(covered):012d}-{uuid.uuid4().hex[:8]}"
        merge(self._read(schema, snapshot, committed)).write.mode("errorifexists").parquet(path)
        out = self._fs.create(self._Path(self._Path(path), COVERED_FILE), False)
        try:
            out.write(bytearray("\n".join(sorted(covered)).encode("utf-8")))
        finally:
            out.close()
        return path

    def maybe_compact(self, schema, merge, max_parts: int = DEFAULT_MAX_PARTS) -> str | None:
        """Compact when more than ``max_parts`` parts would be read; return the
        new snapshot path, or None when the log was small enough."""
        if self.part_count() <= max_parts:
            return None
        return self.compact(schema, merge)
