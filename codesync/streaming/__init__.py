"""Structured Streaming versions of the jobs: encounter activity, change detection, audit counts, queue apply."""
