"""End-to-end batch jobs that combine operators, quality gates and persisted outputs."""
