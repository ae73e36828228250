"""Structured Streaming jobs that incrementally update tables as responses and loads arrive.

Rows may be duplicated or arrive months late, so no job uses a watermark. Each micro-batch is
written with a unique label, which makes replaying it after a restart idempotent.
"""
