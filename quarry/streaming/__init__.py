"""Structured Streaming jobs.

Each job reads files as they arrive, keeps progress and aggregation state in
a checkpoint folder, and writes idempotently, so a stop and restart neither
loses nor double-counts input.  ``trigger(availableNow=True)`` processes what
has arrived and stops; a scheduler can run the same job repeatedly.
"""
