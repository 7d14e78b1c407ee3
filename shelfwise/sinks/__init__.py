"""Writing report results: CSV, JSON lines and Markdown tables, and table
snapshots."""
