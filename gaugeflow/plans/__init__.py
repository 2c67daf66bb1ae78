"""The batch jobs. Each is a function of a session and the folder that holds the input tables.

Jobs that store something also take ``out_dir``. The ``.sql`` file beside a job states the same
result for DuckDB, as an independent check.
"""
