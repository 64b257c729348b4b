"""Data sources and sinks: files, buckets, logs, outputs and warehouse tables."""
