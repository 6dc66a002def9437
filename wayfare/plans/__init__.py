"""End-to-end pipelines: load, export, report and the daily sequence."""
