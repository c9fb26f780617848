"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and a folder for its tables and checkpoints. Restarting with
the same folder resumes from the last checkpoint. No job uses a watermark, because late data must
never be dropped. Use the RocksDB state store if the state exceeds executor memory.
"""
