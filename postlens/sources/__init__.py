"""Table schemas, and readers and writers for files and databases."""
