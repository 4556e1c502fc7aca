"""Distributed operators: first-write-wins deduplication, keyed-table calls, log positions."""
