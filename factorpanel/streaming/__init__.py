"""Structured Streaming jobs that keep tables up to date.

No job sets a watermark, because corrections must be applied however late they arrive. State is
therefore kept per output row (symbol and year, company, or download), never per price or fact.
Every micro-batch ends in an upsert by key, so replaying it after a restart is idempotent.
"""
