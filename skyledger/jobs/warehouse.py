"""Warehouse table definitions and storage layout."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import descriptions, schemas
from skyledger.sources.scratch import create_scratch_dir
from skyledger.sources.table import AppendOnlyLog, Table


class Warehouse:
    """All tables under one root directory: ingested data in ``raw`` and derived tables in ``analytics``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

        self.locations = Table(
            spark, f"{root}/raw/locations", f"{schemas.LOCATIONS}, action STRING"
        )
        self.responses = AppendOnlyLog(
            spark,
            f"{root}/raw/responses",
            f"{schemas.RESPONSES}, attempts INT, fetched BOOLEAN",
        )
        self.fetch_attempts = AppendOnlyLog(
            spark, f"{root}/raw/fetch_attempts", schemas.FETCH_ATTEMPTS
        )
        self.quarantine = AppendOnlyLog(
            spark, f"{root}/raw/quarantine", schemas.QUARANTINE
        )
        self.run_counts = AppendOnlyLog(
            spark, f"{root}/raw/run_counts", schemas.RUN_COUNTS
        )
        self.raw = Table(
            spark,
            f"{root}/raw/weather_daily",
            schemas.RAW,
            "weather_date",
            schemas.DAY_KEY,
            descriptions.RAW,
        )

        self.metrics = self.derived(
            "metrics", schemas.METRICS, "weather_date", descriptions.METRICS
        )
        self.settled_days = self.derived("settled_days", schemas.SETTLED_DAYS)
        self.summary = self.derived(
            "summary", schemas.SUMMARY, about=descriptions.SUMMARY
        )
        self.history = self.derived(
            "history", schemas.HISTORY, "weather_date", descriptions.HISTORY
        )
        self.violations = self.derived("violations", schemas.VIOLATIONS)
        self.faults = self.derived("faults", schemas.FAULTS)
        self.check_report = self.log("check_report", schemas.CHECK_REPORT)

        # Staging DataFrames materialized in scratch storage by a full build, keyed by raw table version.
        self.cleaned: dict[int, DataFrame] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def derived(
        self,
        name: str,
        schema: str,
        date_col: str | None = None,
        about: descriptions.TableDescription | None = None,
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/analytics/{name}", schema, date_col, about=about
        )

    def log(self, name: str, schema: str) -> AppendOnlyLog:
        return AppendOnlyLog(self.spark, f"{self.root}/analytics/{name}", schema)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return f"{self.root}/checkpoints/{stream_name}"
