"""Restartable Structured Streaming jobs.

No job uses a watermark: records can arrive weeks late and must still be counted in the correct bucket.
"""
