"""Structured Streaming jobs.

Each job watches ``<landing_dir>/<table>/`` for new Parquet files and checkpoints under its output directory,
so restarting it with the same directories resumes where it stopped. No row is ever dropped for arriving late.
"""
