"""Readers and writers: stored tables, raw log files and plain-text logs."""
