"""Runnable jobs over a folder of stored tables, and the numbered analyses."""
