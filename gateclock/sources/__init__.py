"""Sources and sinks: input tables, ZIP archives, delivered CSV files, the raw data lake and persisted tables."""
