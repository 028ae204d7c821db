"""Crash-safe table writes using a staged commit protocol.

A job stages all its outputs, writes a manifest, and only then publishes them. If it fails before
writing the manifest, no table has changed. If it fails afterwards, the next run finishes publishing
from the staged files without recomputing them, so no rows are lost or duplicated.
"""

import dataclasses
import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.sources.files import Location, OwnedFolder
from assayline.sources.rewrites import RewriteEffect
from assayline.sources.tables import Table

_MANIFEST = "manifest.json"
_PUBLISHED = "published"

# The leading underscore hides this directory from table readers.
_CHANGES = "_changes"

_MOVERS = 8


class StagedChange:
    """Changes to one or more tables, staged in ``folder`` until :meth:`commit`.

    Multiple threads may stage outputs concurrently.
    """

    def __init__(self, folder: OwnedFolder) -> None:
        self.folder = folder
        self._staging = OwnedFolder(folder.spark, f"{folder.path}/staged")
        self._steps: list[dict] = []

    def append(self, table: Table, rows: DataFrame) -> Table:
        """Stage an append to ``table``. The returned staging table is readable until the commit."""
        staging_table = _get_staging_table(table, self._add_step(table))
        staging_table.append(rows)
        return staging_table

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[str],
        file_counts: Mapping[str, int] | None = None,
        effect: RewriteEffect = RewriteEffect.CHANGES,
    ) -> None:
        """Stage an overwrite of ``partitions`` with ``rows``, which may be derived from ``table``.

        Rows may also belong to partitions that don't exist in the table yet.
        """
        existing_partitions = sorted(set(partitions) & set(table.partitions()))
        if existing_partitions:
            path = self._add_step(
                table,
                replaces=existing_partitions,
                file_counts=file_counts,
                effect=effect,
            )
            table.conform(rows).write.parquet(path)
        else:
            self.append(table, rows)

    def revise(self, table: Table, before: DataFrame, after: DataFrame) -> None:
        """Stage the replacement of the existing rows ``before`` with ``after``.

        Neither input may contain duplicates. Only partitions with updated or deleted rows are
        rewritten.
        """
        if not table.has_data():
            self.append(table, after)
            return
        columns = table.schema.names
        diff_df = self.materialize(
            table.conform(before)
            .withColumn("sign", F.lit(-1))
            .union(table.conform(after).withColumn("sign", F.lit(1)))
            .groupBy(*columns)
            .agg(F.sum("sign").alias("sign"))
            .filter(F.col("sign") != 0)
        )
        removed_df, added_df = (
            diff_df.filter(F.col("sign") == sign).drop("sign") for sign in (-1, 1)
        )
        rewritten_partitions = table.partitions_of(removed_df)
        is_rewritten = table.in_partitions(rewritten_partitions)
        if rewritten_partitions:
            removed_keys_df = removed_df.select(F.struct(*columns).alias("gone"))
            existing_df = table.read_partitions(rewritten_partitions)
            unchanged_df = existing_df.join(
                removed_keys_df, F.struct(*columns) == F.col("gone"), "left_anti"
            )
            self.replace(
                table,
                unchanged_df.union(added_df.filter(is_rewritten)),
                rewritten_partitions,
            )
        self.append(table, added_df.filter(~is_rewritten))

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write an intermediate result and read it back. Its files are deleted on commit."""
        path = f"{self._staging.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.folder.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        (self.folder / _MANIFEST).write_text(json.dumps(self._steps))
        publish(self.folder)
        self._staging.discard()

    def _add_step(self, table: Table, **details: object) -> str:
        if table.has_sink_log():
            raise ValueError(
                f"{table.path} can be changed only by the file sink that writes it"
            )
        relative_path = f"staged/{uuid.uuid4().hex}"
        target = vars(table) | {"schema": table.schema.jsonValue()}
        del target["spark"]
        self._steps.append({"staged": relative_path, "table": target, **details})
        return f"{self.folder.path}/{relative_path}"


def is_fully_staged(change_dir: Location) -> bool:
    """Return whether all outputs of the change in ``change_dir`` have been staged."""
    return (change_dir / _MANIFEST).exists()


def publish(change_dir: Location) -> None:
    """Apply a fully staged change to its tables. Idempotent and safe to retry after a failure."""
    if (change_dir / _PUBLISHED).exists():
        return
    for step in json.loads((change_dir / _MANIFEST).read_text()):
        schema = StructType.fromJson(step["table"].pop("schema"))
        table = Table(change_dir.spark, schema=schema, **step["table"])
        staging_table = _get_staging_table(table, f"{change_dir.path}/{step['staged']}")
        if "replaces" in step:
            effect = RewriteEffect(step["effect"])
            table.replace_partitions(
                staging_table.read(), step["replaces"], step["file_counts"], effect
            )
        elif table.format == "delta":
            table.append(
                staging_table.read(), txnAppId=staging_table.path, txnVersion=0
            )
        else:
            _move_data(staging_table.location, table.location)
    (change_dir / _PUBLISHED).write_text("")


def recover_pending_changes(table: Table) -> None:
    """Finish publishing any changes to ``table`` that a previous run fully staged."""
    changes_root = table.location / _CHANGES
    for name in changes_root.names():
        if is_fully_staged(changes_root / name):
            publish(changes_root / name)


@contextmanager
def staging(root: Location) -> Iterator[StagedChange]:
    """Stage a change in a new directory under ``root`` and commit it if the block succeeds."""
    change_dir = OwnedFolder(root.spark, f"{root.path}/{uuid.uuid4().hex}")
    change = StagedChange(change_dir)
    try:
        yield change
    except Exception:
        change_dir.discard()
        raise
    change.commit()
    change_dir.discard()


def begin_change(table: Table) -> AbstractContextManager[StagedChange]:
    """Recover any interrupted changes to ``table``, then start :func:`staging` a new one.

    Read the table only inside the ``with`` block.
    """
    recover_pending_changes(table)
    return staging(table.location / _CHANGES)


def _get_staging_table(table: Table, path: str) -> Table:
    return dataclasses.replace(table, path=path, format="parquet")


def _move_data(source: Location, target: Location) -> None:
    """Move data files into a table, preserving their names so streams read each exactly once."""
    names = source.data_names()
    if names:
        target.make_folder()
    existing_names = set(target.names())

    def move(name: str) -> None:
        if name not in existing_names:
            (source / name).move_to(target / name)
        elif not (source / name).is_file():
            _move_data(source / name, target / name)

    # On object stores each move is a copy, so run the moves in parallel.
    with ThreadPoolExecutor(_MOVERS) as pool:
        list(pool.map(move, names))
