"""Table loads, relational workloads, readiness checks and run-history analytics."""
