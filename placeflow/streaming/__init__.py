"""Structured Streaming jobs that keep warehouse tables up to date.

Each function returns a configured writer, leaving the trigger to the caller. Late rows are not dropped by default.
Where that would cause unbounded state store growth, the warehouse table holds the state instead: each micro-batch is
aggregated first and then merged into the affected partitions.
"""
