"""Structured Streaming jobs.

Each job takes a streaming DataFrame, checkpoints under its output path and returns the started
query. ``interval`` is the trigger interval; with ``None`` the job processes all available data and
stops. No job uses a watermark, because late-arriving mail must never be dropped.
"""
