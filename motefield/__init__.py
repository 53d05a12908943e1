"""Air-quality ingest, dashboard and fleet analytics on Apache Spark."""

__version__ = "0.1.0"
