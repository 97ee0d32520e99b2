"""Structured Streaming jobs that incrementally update the data lake layers as data arrives."""
