"""Structured Streaming forms of the stateful jobs.

Each job reads its feed with ``readStream`` from a folder where files named
``<feed>*.parquet`` land, keeps its state in the streaming checkpoint under the
run folder, and writes each micro-batch under a folder named by the batch id,
so a retried batch overwrites its own output and a restart from the checkpoint
neither loses nor repeats rows.
"""
