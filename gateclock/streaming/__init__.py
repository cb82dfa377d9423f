"""Streaming jobs that incrementally update stored tables as files and raw rows arrive.

Reloads can arrive years late, so no job uses a watermark or keeps per-flight streaming state, which could never be
evicted. Processed data is tracked in the stored tables, and each micro-batch reads only the months it affects.
"""
