"""Structured Streaming jobs.

Each job takes a streaming DataFrame, its output locations and a ``StreamConfig``, and returns the started query. Late
pings and calls are never dropped: devices buffer for days and their clocks can be decades off, so no watermark is safe.
"""
