"""Multi-table jobs and the per-query jobs that read a folder of tables."""
