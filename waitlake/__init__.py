"""Collect, store, audit and analyse per-store queue readings with Apache Spark."""

__version__ = "0.2.0"
