"""Structured Streaming versions of jobs that must run incrementally and survive restarts."""
