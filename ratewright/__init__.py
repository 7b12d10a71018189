"""Ratewright: ingest, validate, analyse and audit exchange-rate series with Spark."""

__version__ = "0.1.0"
