"""Frequently updated tables with a few rows per user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.operators.dedup import deduplicate_by_key
from assayline.operators.skew import prefilter_by_keys
from assayline.schemas import INT, LONG, schema
from assayline.sources.changes import StagedChange
from assayline.sources.lake import Lake


class UserTable:
    """A merge-on-read Gold table that appends updates and reads the latest version per ``key``.

    The table is partitioned by a hash of ``user_id``. Every ``user_fold_epochs`` versions, one
    bucket is compacted in round-robin order to remove superseded rows. The number of buckets must
    not change for the lifetime of the table.
    """

    def __init__(
        self, lake: Lake, name: str, fields: StructType, key: Sequence[str]
    ) -> None:
        storage_schema = schema(fields, version=LONG, user_bucket=INT)
        self.table = lake.gold_table(name, storage_schema, "user_bucket")
        self._fields = fields.names
        self._key = key
        self._settings = lake.settings

    def read(self) -> DataFrame:
        return self._latest(self.table.read()).select(*self._fields)

    def read_users(self, users: DataFrame) -> DataFrame:
        """Return the latest rows for ``users``, which must be distinct."""
        df = prefilter_by_keys(self.table.read(), users, ["user_id"])
        return self._latest(df.join(users, "user_id", "left_semi")).select(
            *self._fields
        )

    def upsert(self, change: StagedChange, df: DataFrame, version: int) -> None:
        """Stage an upsert of ``df`` (one row per key). ``version`` must increase on every call."""
        num_buckets = self._settings.user_buckets
        compactions, since_compaction = divmod(
            version + 1, self._settings.user_fold_epochs
        )
        bucket = F.pmod(F.xxhash64("user_id"), num_buckets)
        df = df.withColumns({"version": F.lit(version), "user_bucket": bucket})
        df = self.table.conform(df)
        if not since_compaction:
            to_compact = [str(compactions % num_buckets)]
            in_bucket = self.table.in_partitions(to_compact)
            compacted = self._latest(
                self.table.read_partitions(to_compact).union(df.filter(in_bucket))
            )
            change.replace(self.table, compacted, to_compact)
            df = df.filter(~in_bucket)
        change.append(self.table, df)

    def _latest(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self._key, [F.desc("version")])
