"""Structured Streaming jobs that update stored tables as usage, tickets and events arrive.

Records can arrive a year late and must still be counted, so no job uses a watermark. The final
tables are the same regardless of arrival order, micro-batch boundaries and restarts.
"""
