"""Structured Streaming jobs: incremental upserts, monitors and refresh loops.

Every job reads its source with ``readStream`` and hands each micro-batch to
``foreachBatch``, which merges it into partitioned Parquet tables. A merge
recomputes only the partitions the batch touched and is idempotent, so a
replayed batch (after a restart or a lost executor) leaves the tables as
they were; the checkpoint records which batches are done.

``upserts`` keeps cumulative keyed tables, ``monitors`` the windowed counts
and change events, ``stateful`` the per-flight state versions of the change
events and current flights (``applyInPandasWithState``), and ``refresh`` the
minute and hourly refresh loops over landed API responses.
"""
