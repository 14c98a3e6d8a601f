"""Tables maintained incrementally with Structured Streaming.

Rows can arrive months late and must still be included, so no stream here uses a watermark. Every
table converges to the same result regardless of arrival order, batch size or number of restarts.
"""
