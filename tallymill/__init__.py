"""Cleaning jobs, reports and dashboards for business tables, on Apache Spark."""

__version__ = "0.1.0"
