"""Prepare podcast request logs and count downloads from them on Apache Spark."""

__version__ = "0.1.0"
