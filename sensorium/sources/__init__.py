"""Inputs and outputs: topic dumps, Kafka and file streams, event publishing, and capture-folder scans."""
