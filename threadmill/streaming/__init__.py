"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a ``DataStreamWriter`` with its checkpoint location set. The caller
chooses the trigger and starts the query, so the same job can run continuously or on a schedule.
"""
