"""Checkpointed, replay-safe streaming versions of the jobs."""
