"""Structured Streaming jobs that incrementally update the same tables as the batch jobs.

Each run processes the files that have arrived since the previous run, then stops. Checkpoints are stored in the
output directory, so rerunning there, after an interruption or on a schedule, neither loses nor duplicates data.
No job sets a watermark, because files can arrive days late and must still be processed.
"""
