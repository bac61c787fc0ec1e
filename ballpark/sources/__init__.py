"""Readers for landed data and writers for results, on any file system that Spark supports."""
