"""Structured Streaming jobs. Each resumes from its checkpoint and tolerates replayed micro-batches.

A job's ``start`` method takes its input streams and a checkpoint directory and returns the running query.
``every`` sets the trigger interval; without it, the query processes the available data and stops. ``take``
processes a single micro-batch, so that several jobs can share one stream.
"""
