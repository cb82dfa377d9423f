"""Data quality: tests that return findings as rows, quality gates that raise on failures, and raw data diagnostics."""
