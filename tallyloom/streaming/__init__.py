"""Streaming jobs that incrementally update warehouse tables as files arrive.

Input can be arbitrarily late, so the jobs use neither watermarks nor Spark's state store, which
would grow without bound. State lives in the warehouse tables instead: each batch reads and rewrites
only the affected partitions and commits its batch number with them, making replays idempotent.
"""
