"""Runnable jobs and reports.

Every public function here takes a session and the folder of source tables (one
``<table>.parquet`` dataset per table) plus optional parameters, and returns a
DataFrame. Jobs that write create their lake in a fresh folder under the session's
shared working folder (``spark.checkpoint.dir``).
"""
