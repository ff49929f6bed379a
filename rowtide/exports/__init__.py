"""End-to-end export jobs: select changes, assign schema versions and column names, and write data and reports."""
