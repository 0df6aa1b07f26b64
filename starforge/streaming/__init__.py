"""Structured Streaming forms of ingestion and loading.

Each function starts a streaming query with an available-now trigger (process
what has arrived, then stop) and a checkpoint, so calling it again later
resumes where it stopped: files already processed are not read again, and
stateful operators restore their state from the checkpoint.
"""
