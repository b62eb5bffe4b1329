"""Structured Streaming versions of the jobs: event-time watermarks and keyed state."""
