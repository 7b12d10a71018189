"""Readers for the input tables in a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratewright.sources import schemas


@dataclass(frozen=True)
class Inputs:
    """Reads `<folder>/fx_<table>.parquet` (a file or a folder) with an explicit schema."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/fx_{table}.parquet"
        )

    def providers(self) -> DataFrame:
        """Read the provider registry: payload formats, capabilities and default priorities."""
        return self._read("providers", schemas.PROVIDERS)

    def requests(self) -> DataFrame:
        """Read extraction requests, each listing its providers in order of preference."""
        return self._read("requests", schemas.REQUESTS)

    def responses(self) -> DataFrame:
        """Read the provider call log with raw responses (at-least-once delivery)."""
        return self._read("responses", schemas.RESPONSES)

    def arrivals(self) -> DataFrame:
        """Read records awaiting validation and loading (at-least-once delivery)."""
        return self._read("arrivals", schemas.ARRIVALS)

    def rates(self) -> DataFrame:
        """Read the rate history, with one row per provider, pair and timestamp."""
        return self._read("rates", schemas.RATES)

    def watermarks(self) -> DataFrame:
        """Read the load watermark of each series."""
        return self._read("watermarks", schemas.WATERMARKS)

    def quarantine(self) -> DataFrame:
        """Read records rejected by earlier loads."""
        return self._read("quarantine", schemas.QUARANTINE)

    def replica(self) -> DataFrame:
        """Read the warehouse replica of the rate history, which enforces no constraints."""
        return self._read("rate_replica", schemas.RECORD)

    def reference_feed(self) -> DataFrame:
        """Read the public daily reference rates."""
        return self._read("reference_feed", schemas.DATED_RATES)

    def offline_samples(self) -> DataFrame:
        """Read the fallback series used when the public feed has no data for a pair."""
        return self._read("offline_samples", schemas.DATED_RATES)

    def policy_rates(self) -> DataFrame:
        """Read interest-rate decisions with their announced and expected rates."""
        return self._read("policy_rates", schemas.POLICY_RATES)

    def event_quotes(self) -> DataFrame:
        """Read market quotes captured around interest-rate decisions (at-least-once delivery)."""
        return self._read("event_quotes", schemas.EVENT_QUOTES)
