"""Structured Streaming form of the dedup job."""
