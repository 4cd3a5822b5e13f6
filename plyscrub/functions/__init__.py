"""Column expressions shared by the jobs (notation patterns, turn keys, handles)."""
