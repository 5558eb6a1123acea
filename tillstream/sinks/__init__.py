"""Idempotent output sinks. Writing the same batch twice has the same effect as writing it once."""
