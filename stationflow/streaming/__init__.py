"""Continuous and incremental jobs over delivered readings.

Streams read landed files with Structured Streaming's file source, in arrival
(modification-time) order, and keep their progress in a checkpoint folder, so a
restarted job resumes where it stopped. Incremental merges apply delivered
files in order of their first arrival and commit each merge together with the
list of files it applied.
"""
