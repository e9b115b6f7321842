"""Structured Streaming jobs: the raw feeds read as streams with declared schemas,
with progress kept in a checkpoint so that a restart neither loses nor repeats rows."""
