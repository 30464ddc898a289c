"""Structured Streaming jobs for file ingestion, incremental model updates and live counters.

Events can arrive days late and some clocks are a year ahead, so these jobs avoid watermarks,
which would drop rows. All jobs resume from their checkpoints with exactly-once semantics.
"""
