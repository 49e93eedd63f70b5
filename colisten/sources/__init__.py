"""Readers and writers: flat CSV tables, nested slice files, event logs."""
