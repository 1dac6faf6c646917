"""DataFrame-in, DataFrame-out analyses over parsed log lines."""
