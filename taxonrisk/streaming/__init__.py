"""Structured Streaming jobs.

Each job stores its checkpoint and results in one folder and resumes from it without data loss or
duplicates. No job sets a watermark, so late-arriving sightings and scores are always counted.
"""
