"""Models trained on historical flights: delay risk, arrival delay, airport clusters and an on-time forecast."""
