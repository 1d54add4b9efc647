"""Structured Streaming jobs that incrementally update tables from incoming files, posts and labels."""
