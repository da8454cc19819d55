"""Structured Streaming jobs that update stored tables incrementally.

Each job takes an input stream, its table folders and a checkpoint folder, processes all available
input, and returns. Rerun it with the same folders to resume from the checkpoint.
Late rows are never dropped.
"""
