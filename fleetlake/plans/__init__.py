"""Jobs that compose operators with sources and sinks."""
