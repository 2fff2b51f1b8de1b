"""Table writers. Every write is idempotent under a rerun of the same input."""
