"""Readers and writers: corpus tables, raw document files and file sinks."""
