"""Structured Streaming versions of the analyses, with restartable sinks."""
