"""Track table rewrites so streams can distinguish rewritten files from appended ones.

A file stream treats every unseen file as new data, so compaction would duplicate rows. Tables used
as streaming sources therefore log each rewrite: the files it replaces and the write job ID in the
new file names. Before continuing, a stream decides once how to handle each logged rewrite and saves
the decision in its checkpoint.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from enum import StrEnum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.sources.files import Location

_WRITE_JOB_ID_PATTERN = r"/part-\d+-([0-9a-f-]{36})[^/]*$"


class RewriteEffect(StrEnum):
    """How a rewrite affects the rows in its partitions."""

    KEEPS = auto()
    ARCHIVES = auto()
    CHANGES = auto()


class _RewriteAction(StrEnum):
    READ = auto()
    SKIP = auto()
    START_OVER = auto()


class TableRewrittenError(RuntimeError):
    """Raised when a stream cannot continue without losing or duplicating rows."""


class RewriteLog:
    """A log with one numbered directory per rewrite, stored beside the table to survive overwrites."""

    def __init__(self, table: Location) -> None:
        self.table = table
        self.folder = Location(table.spark, f"{table.path}_rewrites")

    def names(self) -> list[str]:
        return self.folder.data_names()

    def read(self, name: str, record_type: str) -> dict | None:
        file = self.folder / name / f"{record_type}.json"
        return json.loads(file.read_text()) if file.exists() else None

    @contextmanager
    def recording(
        self,
        partitions: Collection[str],
        effect: RewriteEffect,
        list_files: Callable[[], DataFrame],
    ) -> Iterator[None]:
        """Log the rewrite performed in the ``with`` block.

        ``list_files`` returns the ``path`` of each file in the affected partitions. A retry reuses
        the first attempt's log entry, which recorded the original files.
        """
        plan = {"partitions": sorted(partitions), "effect": effect}
        names = self.names()
        if (
            names
            and self.read(names[-1], "plan") == plan
            and not self.read(names[-1], "result")
        ):
            entry = self.folder / names[-1]
        else:
            entry = self.folder / f"{len(names):06d}-{uuid.uuid4().hex}"
            list_files().write.parquet((entry / "replaced").path)
            (entry / "plan.json").write_text(json.dumps(plan))
        yield
        job_rows = (
            list_files()
            .select(_extract_write_job_id(F.col("path")))
            .distinct()
            .collect()
        )
        (entry / "result.json").write_text(
            json.dumps({"jobs": [job_id for (job_id,) in job_rows if job_id]})
        )


@dataclass
class RewriteTracker:
    """Decides how the stream using ``checkpoint`` handles each rewrite of a table.

    Files from rewrites before the stream's first batch are read. Files from later rewrites are
    skipped if no rows changed and the stream has read all the replaced files. Otherwise the stream
    fails, unless ``can_start_over`` is set. In that case it reads the new files, but must first
    reset its state for the partitions listed in ``starts_over`` under the rewrite's name.
    """

    log: RewriteLog
    checkpoint: Location
    can_start_over: bool = False
    starts_over: dict[str, list[str]] = field(default_factory=dict, init=False)

    def __post_init__(self) -> None:
        self._known, self._skipped_jobs = self.log.names(), []
        for name in self._known:
            plan = self.log.read(name, "plan")
            result = self.log.read(name, "result")
            if plan is None:
                continue
            if result is None and name == self._known[-1]:
                raise TableRewrittenError(
                    f"finish the interrupted rewrite of {self.log.table.path}"
                )
            action_file = self.checkpoint / "rewrites" / name
            if not action_file.exists():
                action_file.write_text(
                    self._respond(name, RewriteEffect(plan["effect"]))
                )
            action = action_file.read_text()
            if action == _RewriteAction.SKIP and result:
                self._skipped_jobs += result["jobs"]
            elif action == _RewriteAction.START_OVER:
                self.starts_over[name] = plan["partitions"]

    def is_wanted(self) -> Column:
        """Return a file stream predicate that excludes rows written by skipped rewrites."""
        if not self._skipped_jobs:
            return F.lit(True)
        return ~_extract_write_job_id(F.col("_metadata.file_path")).isin(
            self._skipped_jobs
        )

    def check(self) -> None:
        """Raise ``TableRewrittenError`` if a new rewrite has been logged.

        Call before each micro-batch. A rewrite is logged before any of its files appear.
        """
        if self.log.names() != self._known:
            raise TableRewrittenError(
                f"{self.log.table.path} is being rewritten; restart the job after"
            )

    def _respond(self, name: str, effect: RewriteEffect) -> _RewriteAction:
        if not (self.checkpoint / "offsets").data_names():
            return _RewriteAction.READ
        if effect != RewriteEffect.CHANGES and self._has_read_replaced_files(name):
            return _RewriteAction.SKIP
        if effect != RewriteEffect.ARCHIVES and self.can_start_over:
            return _RewriteAction.START_OVER
        cause = (
            "changed rows"
            if effect == RewriteEffect.CHANGES
            else "replaced files it had not read"
        )
        raise TableRewrittenError(
            f"the job at {self.checkpoint.path} can't go on: a rewrite of {self.log.table.path}"
            f" {cause}. Start it again with a new checkpoint and new output folders."
        )

    def _has_read_replaced_files(self, name: str) -> bool:
        """Return whether the checkpoint's file source logs show all replaced files as processed."""
        spark = self.checkpoint.spark
        batch_ids = [
            int(file)
            for file in (self.checkpoint / "commits").names()
            if file.isdigit()
        ]
        if not batch_ids:
            return False
        relative_path = F.substring_index("path", "/", -2).alias("file")
        unprocessed_df = (
            spark.read.schema("path string")
            .parquet((self.log.folder / name / "replaced").path)
            .filter(~_extract_write_job_id(F.col("path")).isin(self._skipped_jobs))
            .select(relative_path)
        )
        # An offsets file has two metadata lines followed by one line per source.
        offsets = (
            (self.checkpoint / f"offsets/{max(batch_ids)}").read_text().splitlines()[2:]
        )
        for source_id, offset in enumerate(offsets):
            if offset != "-":
                reader = spark.read.schema("path string, batchId bigint")
                source_log_df = reader.json(
                    (self.checkpoint / f"sources/{source_id}").path
                )
                processed_df = source_log_df.filter(
                    F.col("batchId") <= json.loads(offset)["logOffset"]
                )
                unprocessed_df = unprocessed_df.join(
                    processed_df.select(relative_path), "file", "left_anti"
                )
        return unprocessed_df.isEmpty()


def _extract_write_job_id(path: Column) -> Column:
    return F.regexp_extract(path, _WRITE_JOB_ID_PATTERN, 1)
