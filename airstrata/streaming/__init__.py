"""Structured Streaming versions of the loads, the summary and the alerts.

Each flow reads a stream of rows, keeps its progress in a checkpoint folder
and can be stopped and restarted without losing or repeating rows:

* staging and raw appends happen in ``foreachBatch`` and are idempotent
  (raw rows staged before are skipped by raw id; landing files loaded before
  are skipped by lineage), so a replayed micro-batch adds nothing twice;
* alerts and collected readings go to file sinks, which commit each
  micro-batch exactly once;
* the regional summary is a stateful streaming aggregation.

No watermark is used: readings are accepted however late they are.
"""
