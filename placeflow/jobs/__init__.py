"""Jobs that run plans against a warehouse, log their writes, and can be safely rerun after an interruption."""
