"""Declarative data quality checks for the warehouse, and audits of its source files and logs."""
