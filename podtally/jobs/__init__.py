"""Batch jobs that read and write directories and are safe to rerun after an interruption."""
