"""Readers and writers: card tables and files, sinks, registry storage."""
