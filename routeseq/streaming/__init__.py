"""Structured Streaming versions of the event log, route keys, profiles and sequences."""
