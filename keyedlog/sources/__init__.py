"""Readers of the message log, consumer-group commits, job configuration and store exports."""
