"""Structured Streaming forms of the warehouse jobs and their keyed state."""
