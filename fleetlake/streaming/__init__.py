"""Structured Streaming queries over the event stream and the operational counters."""
