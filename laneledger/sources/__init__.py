"""Schema definitions, readers for tables and CSV extracts, and the table store for job output."""
