"""Analyses beyond the marts: delay propagation across aircraft and airports, anomalies and approximate aggregates."""
