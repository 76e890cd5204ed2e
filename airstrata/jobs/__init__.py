"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the stored tables as ``<table>.parquet``.
Jobs that write tables work in a fresh store under the session's checkpoint
folder whose starting state is the folder's tables: raw and staging history
are read in place as a read-only base, the mart and the run log are copied.
"""
