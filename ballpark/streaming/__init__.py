"""Structured Streaming jobs that incrementally update tables as pitch data arrives."""
