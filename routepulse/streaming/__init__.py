"""Structured Streaming jobs that incrementally update stored tables.

Late-arriving timetable rows must never be dropped, so these jobs do not use watermarks.
"""
