"""Structured Streaming jobs that incrementally update stored tables.

The jobs use no watermarks: journeys have an unbounded lookback, so late data is never dropped.
Results are independent of arrival order and micro-batch boundaries, and each job can be stopped
and restarted on the same output folder without losing or duplicating data.
"""
