"""Structured Streaming jobs over the ledger and its change feed.

Lines can arrive months late and be restated years later, so no job sets a watermark. Late data is
never dropped, and results are independent of arrival order and batch boundaries.
"""
