"""Structured Streaming jobs that incrementally update stored tables.

Comments can arrive weeks late, and some have incorrect timestamps months in the future that would
advance a watermark past all valid rows. These jobs therefore use no watermark and drop no late
data, so their results are independent of arrival order and micro-batch boundaries.

Each micro-batch is processed as a static DataFrame, using the same code as the batch jobs. State is
kept in stored tables, where each micro-batch reads and rewrites only the keys it contains.
"""
