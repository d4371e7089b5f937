"""Spark jobs that turn raw energy telemetry into clean tables, forecasts, alerts and plans."""

__version__ = "0.1.0"
