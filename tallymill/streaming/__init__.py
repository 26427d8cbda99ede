"""Streaming jobs that update tables incrementally as files arrive.

These jobs do not use watermarks: reports and order lines can arrive more than a year late and must not be
dropped. Results are therefore independent of arrival order and micro-batch boundaries.
"""
