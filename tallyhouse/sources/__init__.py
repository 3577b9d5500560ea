"""Readers and writers for data directories, entity CSV files, event logs and persisted result tables."""
