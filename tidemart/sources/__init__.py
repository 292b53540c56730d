"""Readers of the message topics and base tables, and the writers of outputs."""
