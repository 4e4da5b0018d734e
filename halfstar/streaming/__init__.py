"""Structured Streaming jobs that incrementally update results and resume from checkpoints."""
