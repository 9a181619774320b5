"""Structured Streaming jobs.

Each job takes streaming DataFrames and a folder for its checkpoint and tables, and returns a ``StreamJob``.
The caller sets a trigger on its writer and calls ``start()``. No job sets an event-time watermark, because
bookings and readings can arrive weeks late and must still be processed.
"""
