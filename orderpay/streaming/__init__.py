"""Structured Streaming jobs over landing folders: the report appended as files
land, and payment outcome counts per local day and method."""
