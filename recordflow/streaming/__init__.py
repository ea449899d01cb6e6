"""Restartable Structured Streaming jobs.

Every job takes a checkpoint folder and a trigger. Restarting a job with the
same checkpoint resumes from the last committed batch: file sinks commit
exactly once through their own log, and ``foreachBatch`` writers write to
folders named by batch id, so a replayed batch replaces its own output.
"""
