"""The system of record: the rate, watermark and quarantine tables under one folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.model import KEY_COLUMNS
from ratewright.session import run_concurrently
from ratewright.sources import schemas
from ratewright.sources.tables import (
    Table,
    partition_by_day,
    partition_by_month,
    partition_by_provider,
)

# `arrival_seq` identifies a row's source arrival and `lineage` its provider response; each is null
# for rows loaded another way. `write_count` is the number of daily loads that wrote the row.
_RATES_SCHEMA = (
    f"{schemas.RATES}, arrival_seq bigint, write_count int, lineage {schemas.LINEAGE}"
)
_QUARANTINE_SCHEMA = f"quarantine_id string, arrival_seq bigint, {schemas.REJECTION}"
_HANDLED_SCHEMA = "arrival_seq bigint, received_at timestamp"
_OPENING_WATERMARKS_SCHEMA = f"{schemas.SERIES}, load_date date, watermark timestamp"


class RateStore:
    """The tables maintained by load jobs. An empty folder is treated as an empty store.

    Daily loads also record processed arrival IDs in `handled`, partitioned by date received, and
    start-of-day watermarks in `opening_marks`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        rates_partitioning = {
            **partition_by_provider(),
            **partition_by_month("timestamp"),
        }
        self.rates = Table(
            spark, f"{folder}/rates", _RATES_SCHEMA, rates_partitioning, KEY_COLUMNS
        )
        self.watermarks = Table(spark, f"{folder}/watermarks", schemas.WATERMARKS)
        quarantine_partitioning = partition_by_month("source_timestamp")
        self.quarantine = Table(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, quarantine_partitioning
        )
        self.handled = Table(
            spark, f"{folder}/handled", _HANDLED_SCHEMA, partition_by_day("received_at")
        )
        self.opening_marks = Table(
            spark, f"{folder}/opening_marks", _OPENING_WATERMARKS_SCHEMA
        )

    def seed(
        self,
        rates: DataFrame | None = None,
        watermarks: DataFrame | None = None,
        quarantine: DataFrame | None = None,
    ) -> RateStore:
        """Seed the store from the given DataFrames, skipping tables that already exist."""

        def seed_table(table: Table, df: DataFrame | None) -> None:
            if df is not None and not table.exists():
                table.replace(df)

        run_concurrently(
            self.spark,
            lambda: seed_table(self.rates, rates),
            lambda: seed_table(self.watermarks, watermarks),
            lambda: seed_table(self.quarantine, quarantine),
        )
        return self

    def add_to_quarantine(self, entries: DataFrame) -> None:
        """Append entries whose `quarantine_id` is not already in the quarantine table."""
        self.quarantine.add_missing(entries, ["quarantine_id"])

    def census(self, run_time: datetime) -> DataFrame:
        """Count each table's rows, and the rates and watermarks written at `run_time`, per provider."""
        updated_in_run = (F.col("updated_at") == run_time).alias("is_fresh")
        rates_df, watermarks_df, quarantine_df = (
            table.read().select("data_source", F.lit(name).alias("table"), is_fresh)
            for name, table, is_fresh in (
                ("rates", self.rates, updated_in_run),
                ("marks", self.watermarks, updated_in_run),
                ("quarantine", self.quarantine, F.lit(False)),
            )
        )
        table = F.col("table")
        is_fresh = F.col("is_fresh")
        return (
            rates_df.union(watermarks_df)
            .union(quarantine_df)
            .groupBy("data_source")
            .agg(
                F.count_if(table == "rates").alias("rate_rows"),
                F.count_if((table == "rates") & is_fresh).alias("written_rows"),
                F.count_if(table == "marks").alias("marks"),
                F.count_if((table == "marks") & is_fresh).alias("advanced_marks"),
                F.count_if(table == "quarantine").alias("quarantine_rows"),
            )
        )
