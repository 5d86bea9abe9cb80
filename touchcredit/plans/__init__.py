"""End-to-end jobs that read inputs, apply operators and persist the results to tables."""
