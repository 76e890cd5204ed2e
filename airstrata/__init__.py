"""airstrata: layered air-quality readings on Spark.

Readings flow from a readings API (JSON replies) into a CSV landing area, then
through three table layers: raw (every landed line with its lineage), staging
(typed, one row per reading key) and a regional mart (per-region averages).
Analysis queries, quality checks, views and a run log sit on top.

Every transformation is a lazy DataFrame -> DataFrame function; the few jobs
that write tables live in ``airstrata.plans``.
"""

__all__ = ["spec"]
