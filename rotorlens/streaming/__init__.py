"""Structured Streaming jobs.

Each job checkpoints its progress and state under `_checkpoints` in its output directory, so
restarting it with the same directory resumes processing without losing or duplicating rows.
"""
