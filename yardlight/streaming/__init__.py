"""Streaming jobs that update tables incrementally as input arrives.

Each run processes the input that arrived since the previous run, then stops. Checkpoints are stored alongside the
tables, so rerunning a job with the same ``output`` resumes it; ``files_per_batch`` limits the micro-batch size.
"""
