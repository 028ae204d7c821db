"""Deployment settings and parsing of their environment variables."""

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from assayline.schemas import MESSAGE_VERSIONS, build_bronze_schema

# Business defaults: accepted currencies, allowed lateness and leaderboard size.
DEFAULT_CURRENCIES = ("USD", "ARS", "EUR")
DEFAULT_LATENESS = timedelta(hours=2)
DEFAULT_TOP_N = 10


def normalize_currency_codes(codes: str | Iterable[str]) -> tuple[str, ...]:
    """Normalize currency codes given as an iterable or a comma-separated string."""
    raw_codes = codes.split(",") if isinstance(codes, str) else codes
    return tuple(code.strip().upper() for code in raw_codes if code.strip())


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for transactions.

    Attributes:
        currencies: Accepted currency codes. Must not be empty.
        source_timezone: Time zone of the producers. Applied to every timestamp string, even those
            with ``Z`` or an offset, so keep UTC unless all producers send local time.
        strict: Also reject non-finite amounts and event times far in the future.
        legacy_times: Also parse epoch values and ``DD/MM/YYYY hh:mm:ss`` as timestamps.
    """

    currencies: str | tuple[str, ...] = DEFAULT_CURRENCIES
    source_timezone: str = "UTC"
    strict: bool = False
    legacy_times: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "currencies", normalize_currency_codes(self.currencies)
        )
        if not self.currencies:
            raise ValueError("the list of allowed currencies is empty")


@dataclass(frozen=True)
class Settings:
    """Settings for one environment. Paths left as ``None`` default to under ``data_root``.

    The README lists each setting with its environment variable.
    """

    data_root: str
    app_name: str = "assayline"

    topic: str = "transactions_dev"
    topic_format: str = "kafka"
    bootstrap_servers: str = "localhost:9094"
    security_protocol: str = "PLAINTEXT"
    starting_offsets: str = "earliest"
    max_per_trigger: int | None = None
    message_version: int = 1
    batch_by: str = "trigger"

    bronze_path: str | None = None
    silver_path: str | None = None
    quarantine_path: str | None = None
    gold_path: str | None = None
    bronze_checkpoint: str | None = None
    silver_checkpoint: str | None = None
    gold_checkpoint: str | None = None
    bronze_partition_column: str = "event_date"
    table_format: str = "parquet"

    rules: ValidationRules = ValidationRules()
    lateness: timedelta = DEFAULT_LATENESS
    dedup_scope: str = "global"
    dedup_hold: timedelta = DEFAULT_LATENESS
    dedup_store: str = "table"
    hourly_volume: bool = False

    gold_mode: str = "daily"
    leaderboard_depth: int = DEFAULT_TOP_N

    trigger_interval: str | None = None
    user_buckets: int = 16
    user_fold_epochs: int = 60
    retention: timedelta = timedelta(days=45)
    target_file_bytes: int = 128 * 2**20

    def __post_init__(self) -> None:
        choices = {
            "topic_format": ("kafka", "parquet", "text"),
            "message_version": tuple(MESSAGE_VERSIONS),
            "batch_by": ("trigger", "broker_date"),
            "bronze_partition_column": tuple(build_bronze_schema().names),
            "table_format": ("parquet", "delta"),
            "dedup_scope": ("global", "bounded"),
            "dedup_store": ("table", "state"),
            "gold_mode": ("daily", "per_batch", "both"),
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} is {getattr(self, name)!r}; expected one of {allowed}"
                )
        for name in (
            "leaderboard_depth",
            "user_buckets",
            "user_fold_epochs",
            "target_file_bytes",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("lateness", "dedup_hold", "retention"):
            if getattr(self, name) < timedelta(0):
                raise ValueError(f"{name} must not be negative")
        if self.hourly_volume and self.dedup_store != "table":
            raise ValueError("hourly_volume needs dedup_store='table'")
        if self.topic_format == "text" and self.starting_offsets != "earliest":
            raise ValueError("a folder of text messages has no offsets to start from")

    @classmethod
    def from_env(cls, environ: Mapping[str, str] = os.environ) -> "Settings":
        """Load settings from environment variables. Setting only ``ENV`` is sufficient."""
        env_name = environ.get("ENV", "dev")
        defaults = {
            "data_root": f"data/{env_name}",
            "app_name": f"assayline-{env_name}",
            "topic": f"transactions_{env_name}",
            "rules": ValidationRules(**_read(environ, _RULE_ENV_VARS)),
        }
        return cls(**defaults | _read(environ, _ENV_VARS))


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=int(text))


def _parse_days(text: str) -> timedelta:
    return timedelta(days=int(text))


def _read(environ: Mapping[str, str], env_vars: dict) -> dict:
    values = {}
    for env_var, (field, parse) in env_vars.items():
        if env_var in environ:
            try:
                values[field] = parse(environ[env_var])
            except ValueError as error:
                raise ValueError(f"{env_var}: {error}") from error
    return values


# Map each environment variable to a (field name, parser) pair.
_RULE_ENV_VARS = {
    "ALLOWED_CURRENCIES": ("currencies", str),
    "SOURCE_TIMEZONE": ("source_timezone", str),
    "STRICT_VALIDATION": ("strict", _parse_bool),
    "LEGACY_TIME_FORMATS": ("legacy_times", _parse_bool),
}
_ENV_VARS = {
    "DATA_ROOT": ("data_root", str),
    "SPARK_APP_NAME": ("app_name", str),
    "KAFKA_TOPIC": ("topic", str),
    "TOPIC_FORMAT": ("topic_format", str),
    "KAFKA_BOOTSTRAP_SERVERS": ("bootstrap_servers", str),
    "KAFKA_SECURITY_PROTOCOL": ("security_protocol", str),
    "STARTING_OFFSETS": ("starting_offsets", str),
    "MAX_PER_TRIGGER": ("max_per_trigger", int),
    "MESSAGE_VERSION": ("message_version", int),
    "BATCH_BY": ("batch_by", str),
    "BRONZE_OUTPUT_PATH": ("bronze_path", str),
    "SILVER_OUTPUT_PATH": ("silver_path", str),
    "QUARANTINE_OUTPUT_PATH": ("quarantine_path", str),
    "GOLD_OUTPUT_PATH": ("gold_path", str),
    "BRONZE_CHECKPOINT_PATH": ("bronze_checkpoint", str),
    "SILVER_CHECKPOINT_PATH": ("silver_checkpoint", str),
    "GOLD_CHECKPOINT_PATH": ("gold_checkpoint", str),
    "BRONZE_PARTITION_COL": ("bronze_partition_column", str),
    "TABLE_FORMAT": ("table_format", str),
    "LATENESS_MINUTES": ("lateness", _parse_minutes),
    "DEDUP_SCOPE": ("dedup_scope", str),
    "DEDUP_HOLD_MINUTES": ("dedup_hold", _parse_minutes),
    "DEDUP_STORE": ("dedup_store", str),
    "HOURLY_VOLUME": ("hourly_volume", _parse_bool),
    "GOLD_MODE": ("gold_mode", str),
    "LEADERBOARD_DEPTH": ("leaderboard_depth", int),
    "TRIGGER_INTERVAL": ("trigger_interval", str),
    "USER_BUCKETS": ("user_buckets", int),
    "USER_FOLD_EPOCHS": ("user_fold_epochs", int),
    "RETENTION_DAYS": ("retention", _parse_days),
    "TARGET_FILE_BYTES": ("target_file_bytes", int),
}
