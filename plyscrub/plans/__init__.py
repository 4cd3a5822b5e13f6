"""End-to-end batch jobs that read, judge and write whole datasets."""
