"""End-to-end jobs: load, append, report, history."""
