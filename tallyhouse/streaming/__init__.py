"""Structured Streaming jobs that read input files and incrementally update stored tables.

Each job processes the available input, commits one version per micro-batch, and returns the resulting table. Rerun
it with the same ``output_dir`` to process only new input, or pass ``every`` to keep it running. ``files_per_batch``
limits the batch size. Arrival order and batch boundaries affect only a new customer's id and name spelling.
"""
