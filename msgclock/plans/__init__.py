"""Batch jobs, one function per report.

Each takes DataFrames and returns a DataFrame; a ``*_job(spark, folder)``
wrapper reads the log tables from a folder.  Reference SQL for DuckDB sits
beside the job it describes, as ``*_SQL`` constants.
"""
