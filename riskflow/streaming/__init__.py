"""Structured Streaming jobs over the trip, incident and landing feeds."""
