"""Structured Streaming versions of the feed jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off, and every sink is exactly-once:

* row sinks (ingest, de-duplication) append through Spark's file sink, whose
  commit log ignores files of unfinished batches;
* additive results (funnel counts, hourly views, current property values)
  are written per micro-batch as partial results under
  ``<sink>/batch_id=<n>``. A replayed batch overwrites its own folder, and
  readers merge the partials, so lateness never drops a row and no
  streaming state grows with the number of keys;
* visits are session windows in complete mode, rewritten as a whole table
  each batch, because a late row may merge two visits already written.

For large de-duplication state, run the session with the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``).
"""
