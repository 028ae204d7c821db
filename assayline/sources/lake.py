"""Table definitions and checkpoint locations for one environment."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from assayline import schemas
from assayline.session import configure_session, require_delta
from assayline.settings import Settings
from assayline.sources.tables import Table
from assayline.sources.topic import open_topic


class Lake:
    """Resolves table and checkpoint locations from the settings. Construction performs no I/O."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        if settings.table_format == "delta":
            require_delta(spark)
        self.spark = configure_session(spark)
        self.settings = settings
        self.topic = open_topic(spark, settings)
        self.bronze = Table(
            spark,
            settings.bronze_path or self._under_root("bronze/transactions"),
            schemas.build_bronze_schema(
                schemas.MESSAGE_VERSIONS[settings.message_version]
            ),
            settings.bronze_partition_column,
            followed=True,
        )
        self.positions = self.table("bronze/positions", schemas.OFFSET_COMMITS, None)
        silver = self.table(
            "silver/transactions", schemas.SILVER, path=settings.silver_path
        )
        quarantine = self.table(
            "quarantine/transactions", schemas.QUARANTINE, path=settings.quarantine_path
        )
        self.silver = replace(silver, followed=True)
        self.quarantine = replace(quarantine, followed=True)
        self.late_rows = self.table("silver/late_rows", schemas.LATE_ROWS)
        self.batch_metrics = self.table(
            "silver/batch_metrics", schemas.BATCH_METRICS, None
        )
        self.aggregates_daily = self.gold_summary(
            "aggregates_daily", schemas.AGGREGATES_DAILY
        )
        self.top_users_daily = self.gold_summary(
            "top_users_daily", schemas.TOP_USERS_DAILY
        )
        self.aggregates_per_batch = self.gold_summary(
            "aggregates_per_batch", schemas.AGGREGATES_PER_BATCH
        )
        self.top_users_per_batch = self.gold_summary(
            "top_users_per_batch", schemas.TOP_USERS_PER_BATCH
        )

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = "event_date",
        path: str | None = None,
    ) -> Table:
        """Return the table ``name`` under the data root, or at ``path`` if given."""
        path = path or self._under_root(name)
        return Table(self.spark, path, schema, partition_by, self.settings.table_format)

    def gold_table(
        self, name: str, schema: StructType, partition_by: str | None = "event_date"
    ) -> Table:
        """Return the table ``name`` in the Gold directory."""
        gold_dir = self.settings.gold_path or self._under_root("gold")
        return self.table(name, schema, partition_by, path=f"{gold_dir}/{name}")

    def gold_summary(
        self, name: str, schema: StructType, partition_by: str = "event_date"
    ) -> Table:
        """Return a Gold summary table, whose partitions don't grow with input volume."""
        return replace(self.gold_table(name, schema, partition_by), summary=True)

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint directory of a streaming job."""
        overrides = {
            "bronze": self.settings.bronze_checkpoint,
            "silver": self.settings.silver_checkpoint,
            "gold": self.settings.gold_checkpoint,
        }
        return overrides.get(job) or self._under_root(f"checkpoints/{job}")

    def _under_root(self, relative_path: str) -> str:
        return f"{self.settings.data_root.rstrip('/')}/{relative_path}"
