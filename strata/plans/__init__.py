"""Reusable plan shapes: skew-safe ordered scans and the folder hierarchy."""
