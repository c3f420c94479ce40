"""Batch jobs, organised into one package per domain.

A job is a function that takes DataFrames or, if it writes data, a ``Lake``. Each job has a matching entry point,
``run_<name>(spark, data_dir)``, which runs it on a directory of Parquet tables without modifying that directory.
"""
