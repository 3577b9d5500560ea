"""Warehouse models: three staging views, shared fact tables and seven monthly marts."""
