"""Structured Streaming jobs that incrementally update tables as form rows arrive.

Each job processes the available data and returns its output table. When rerun with the same
`target`, it resumes from its checkpoint. If `every` sets a trigger interval, such as `"1 minute"`,
it runs until stopped.

Corrections arrive months late and some rows have no timestamp, so the jobs use no watermarks: late
rows are never dropped, and results do not depend on arrival order or micro-batch boundaries.
"""
