"""Structured Streaming forms of the jobs.

Every job reads a stream of landing rows (``readStream`` over a folder that
receives Parquet files), keeps its progress in a checkpoint folder and writes
to sinks that tolerate replay: stateful operators keep their state in the
checkpoint, and ``foreachBatch`` writers write a folder named after the
batch id once: a batch re-run after a failure finds its committed output and
skips it, so nothing is written twice or overwritten.
"""
