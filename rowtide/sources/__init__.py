"""Readers that load stored tables, binlog files and replica packets as DataFrames of events."""
