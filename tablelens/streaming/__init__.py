"""Structured Streaming versions of the catalogue jobs: file-source streams whose progress
is kept in a checkpoint folder, so a stopped job resumes without losing or repeating rows."""
