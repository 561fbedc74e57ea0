"""Shared test utilities: input builders, pure Python reference implementations of the jobs, and comparison helpers."""
