"""End-to-end jobs on a warehouse directory: ingesting files, building and publishing marts, and maintenance."""
