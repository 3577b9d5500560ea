"""Subscription billing, payment and product-usage analytics on Apache Spark."""

__version__ = "0.1.0"
