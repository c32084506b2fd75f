"""Readers and writers of the monitoring lake."""
