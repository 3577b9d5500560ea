"""Validate delivered events, deduplicate them by id and append them to the event logs."""
