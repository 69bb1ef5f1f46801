"""Batch jobs that read from input paths, apply operators and write the results.

Jobs return their tables keyed by name. Reports overwrite their previous output, so every job is safe to rerun.
"""
