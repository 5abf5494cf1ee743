"""Shipment and account analytics for freight brokers, built on PySpark."""

__version__ = "0.1.0"
