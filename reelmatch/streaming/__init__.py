"""Structured Streaming sources, checkpointed sinks and incrementally updated tables.

No stream uses a watermark. Events are ordered by `(ts, seq)` however late they arrive, so results
are independent of micro-batch boundaries and read order.
"""
