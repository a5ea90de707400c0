"""Incremental forms of the per-article CTR and the usage counters.

Both read a folder of Parquet files as a file stream, keep what they must
remember in Spark's checkpointed state store, and write a result of each
micro-batch to ``batch=<id>``.  A replayed batch overwrites its own folder, so a
restart from the checkpoint counts nothing twice.  The current CTR is the sum
over all batch folders; the current usage counters are the latest row per key
(``current_state``).
"""
