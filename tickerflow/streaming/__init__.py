"""Structured Streaming jobs.

Each job reads a streaming DataFrame (typically a folder where files land) and keeps a stored
result that is exact after any stop and restart from its checkpoint. Micro-batches write only
their own partition of the stored table (``batch=<id>``), so a batch replayed after a failure
replaces its earlier output instead of adding to it.
"""
