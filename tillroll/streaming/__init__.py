"""Structured Streaming jobs over delivered sales files.

Sales lines arrive as Parquet files in a landing folder, oldest delivery
first.  Every job records its progress in a checkpoint folder, and every sink
is idempotent per micro-batch (a replayed batch overwrites its own output), so
stopping at any point and restarting neither loses nor repeats a line.
"""
