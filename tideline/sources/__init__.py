"""Readers and writers: tables, files, logs and key-value style sinks."""
