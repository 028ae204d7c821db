"""Exactly-once micro-batches with multi-table writes and file-backed state.

``foreachBatch`` retries a micro-batch after a failure. Each micro-batch, or epoch, is committed as
one staged change, so a retry either starts from unmodified tables or only finishes publishing.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from assayline.session import cached
from assayline.sources.changes import StagedChange, is_fully_staged, publish
from assayline.sources.files import Location, OwnedFolder
from assayline.sources.lake import Lake
from assayline.sources.rewrites import RewriteTracker, RewriteLog
from assayline.sources.tables import Table, create_empty_df
from assayline.streaming.queries import start_query


class Epoch(StagedChange):
    """The staged outputs of one micro-batch and the state it saves for the next."""

    def __init__(
        self, epoch_id: int, folder: OwnedFolder, previous: Location | None
    ) -> None:
        super().__init__(folder)
        self.number = epoch_id
        self._previous = previous

    def recall(self, name: str, schema: StructType) -> DataFrame:
        """Load the state the previous epoch saved under ``name``. Empty for the first epoch."""
        if self._previous is None:
            return create_empty_df(self.folder.spark, schema)
        return _get_state_table(self._previous, name, schema).read()

    def remember(self, name: str, schema: StructType, df: DataFrame) -> DataFrame:
        """Save ``df`` as state for the next epoch and return the saved copy."""
        state_table = _get_state_table(self.folder, name, schema)
        state_table.append(df)
        return state_table.read()

    def first_seen(self, name: str, items: Collection[str]) -> set[str]:
        """Save ``items`` under ``name`` and return those the previous epoch did not save.

        Intended for small collections.
        """
        (self.folder / f"{name}.json").write_text(json.dumps(list(items)))
        if self._previous is None:
            return set(items)
        return set(items) - set(
            json.loads((self._previous / f"{name}.json").read_text())
        )


StageFunction = Callable[[DataFrame, Epoch], None]


class EpochSink:
    """A ``foreachBatch`` function that commits the output of ``stage_fn`` for each micro-batch.

    Spark counts a micro-batch's input rows on every read, so set ``cache`` unless ``stage_fn``
    reads it exactly once. Always set it after a stateful operator, which commits its state only
    once every partition has been read. Without ``cache``, ``stage_fn`` is also called for empty
    micro-batches.
    """

    def __init__(
        self,
        checkpoint: Location,
        stage_fn: StageFunction,
        cache: bool,
        trackers: Sequence[RewriteTracker],
    ) -> None:
        self._followers = trackers
        self._root = checkpoint / "epochs"
        self._stage = stage_fn
        self._cache = cache
        self._committed: list[OwnedFolder] = []

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        for tracker in self._followers:
            tracker.check()
        last_staged_id, last_staged_folder = self._last_sealed()
        with cached(batch) if self._cache else nullcontext():
            is_empty = self._cache and batch.count() == 0
            if epoch_id == last_staged_id:
                publish(last_staged_folder)
            elif not is_empty:
                self._commit(batch, epoch_id, previous=last_staged_folder)

    def _commit(
        self, batch: DataFrame, epoch_id: int, previous: Location | None
    ) -> None:
        folder = OwnedFolder(
            self._root.spark, f"{self._root.path}/{epoch_id}-{uuid.uuid4().hex}"
        )
        epoch = Epoch(epoch_id, folder, previous)
        try:
            self._stage(batch, epoch)
        except Exception:
            folder.discard()
            raise
        epoch.commit()
        # An epoch is never read again once the next one is fully staged.
        while self._committed:
            self._committed.pop().discard()
        self._committed.append(folder)

    def _last_sealed(self) -> tuple[int, Location] | tuple[None, None]:
        attempts = [
            (int(name.partition("-")[0]), name) for name in self._root.data_names()
        ]
        for epoch_id, name in sorted(attempts, reverse=True):
            if is_fully_staged(self._root / name):
                return epoch_id, self._root / name
        return None, None


class EpochJob:
    """A query that streams from tables and commits its micro-batches as epochs."""

    def __init__(self, lake: Lake, name: str, checkpoint: str | None = None) -> None:
        self.checkpoint = Location(lake.spark, checkpoint or lake.checkpoint(name))
        self._lake, self._name = lake, name
        self._followers: list[RewriteTracker] = []

    def follow(self, table: Table, can_start_over: bool = False) -> DataFrame:
        """Stream the rows appended to a table. See :class:`RewriteTracker` for rewrite handling."""
        tracker = RewriteTracker(
            RewriteLog(table.location), self.checkpoint, can_start_over
        )
        self._followers.append(tracker)
        return table.stream(tracker.is_wanted())

    def starts_over(self) -> dict[str, list[str]]:
        """Return the partitions that the stream reprocesses, keyed by rewrite."""
        return {
            name: partitions
            for tracker in self._followers
            for name, partitions in tracker.starts_over.items()
        }

    def start(
        self,
        stream: DataFrame,
        stage_fn: StageFunction,
        output_mode: str = "append",
        cache: bool = False,
    ) -> StreamingQuery:
        sink = EpochSink(self.checkpoint, stage_fn, cache, self._followers)
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink)
        return start_query(self._lake, writer, self._name, self.checkpoint.path)


def _get_state_table(folder: Location, name: str, schema: StructType) -> Table:
    return Table(folder.spark, f"{folder.path}/state/{name}", schema, partition_by=None)
