"""Readers and writers for logs, reference lists, event files, reports and stored tables."""
