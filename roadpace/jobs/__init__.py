"""End-to-end jobs, from raw input to stored tables and reports."""
