"""Column expressions shared by the jobs (names, flags, bytes, UTF-16 text)."""
