"""Structured Streaming jobs that incrementally update stored tables.

Hospital messages can arrive weeks or months late and must still be processed, so no job sets a watermark and
state is retained indefinitely. ``build_session`` configures the RocksDB state store to keep that state off the heap.
"""
