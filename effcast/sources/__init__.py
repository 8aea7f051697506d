"""Readers and writers: trace tables, enriched extracts, trial logs, models."""
