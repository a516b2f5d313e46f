"""Spend, supplier and savings analytics over a purchase-order ledger, on Apache Spark."""

__version__ = "0.1.0"
