"""Structured Streaming jobs that incrementally update tables as files land.

Each run processes the files that arrived since the previous run and then stops. No job sets a
watermark, because late-arriving readings must never be dropped.
"""
