"""Incremental jobs that keep tables current as input files arrive.

Every job reads its input with Structured Streaming and processes each micro-batch in
``foreachBatch``. A batch writes only into its own ``batch_id=N`` folder of the output
table, overwriting it, so a batch replayed after a failure or restart replaces its own
earlier attempt and never doubles anything; the checkpoint records which input files
each batch took. Readers resolve the folders into the current state (latest version,
summed deltas, newest report per date).
"""
