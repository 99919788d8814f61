"""Jobs that read from a warehouse, apply operators and write the result. Each job is safe to rerun."""
