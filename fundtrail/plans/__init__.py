"""Batch jobs.

Each module provides DataFrame transformations, and jobs with the signature
``job(spark, data_dir)`` that run them over a directory of Parquet tables. ``sql/`` contains reference
SQL implementations of the jobs, and the tests compare the results of the two.
"""
