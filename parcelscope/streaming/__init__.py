"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, because reviews and corrections can arrive months late and must still be
counted. Per-order state is therefore kept in stored tables rather than in executor memory. These
tables are bucketed by key, so a micro-batch shuffles only its own rows and writes only its changes.
"""
