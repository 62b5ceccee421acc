"""Batch jobs that write tables: loads, register inserts, data cleaning and table maintenance."""
