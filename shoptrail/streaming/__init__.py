"""Streaming jobs that keep tables up to date. Each starts and returns a streaming query.

No job uses a watermark: events can be days late, and one bad timestamp would close every window.
State lives in Spark's state store, on disk when it grows with sessions or messages, so the cost
of a micro-batch scales with its input rather than with the stored data.
"""
