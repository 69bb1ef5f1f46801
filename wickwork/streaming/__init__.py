"""Structured Streaming jobs.

Each job takes a stream and a location, and returns a configured writer with no trigger set. Checkpoints are
stored under the location, so a job restarted there resumes where it stopped. Results are independent of
micro-batch boundaries.
"""
