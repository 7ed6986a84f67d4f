"""The reports and maintenance jobs.

Each report is a function of DataFrames.  Each ``*_job`` function takes a
Spark session and a folder of Parquet tables, reads what the report needs and
returns its DataFrame, so a scheduler can run it by name.
"""
