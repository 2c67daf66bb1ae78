"""Persisted state that is updated incrementally by both daily batch jobs and streaming jobs."""
