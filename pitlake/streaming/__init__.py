"""Structured Streaming versions of the load jobs.

Each job takes a streaming DataFrame and a target table, and returns a ``DataStreamWriter``. Optionally set a
trigger, then start it with ``pitlake.streaming.sinks.start``. No job uses an event-time watermark, because
corrections can arrive years late and must never be dropped.
"""
