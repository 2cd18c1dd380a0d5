"""Column expressions shared by all jobs. Nothing here reads, writes or shuffles."""
