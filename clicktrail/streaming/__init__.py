"""Structured Streaming jobs. They never drop late data and resume from their checkpoints after a restart."""
