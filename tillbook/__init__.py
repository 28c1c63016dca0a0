"""Tillbook: Apache Spark pipelines that turn raw retail feeds into reliable sales metrics."""

__version__ = "0.1.0"
