"""Readers and writers: Parquet tables, raw deliveries, XML folders and stored reports."""
