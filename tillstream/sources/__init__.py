"""Sources of records and lookup data: topics, stored logs and text files."""
