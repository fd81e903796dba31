"""The staged chain from raw tables to dashboard tables, and the job entry points."""
