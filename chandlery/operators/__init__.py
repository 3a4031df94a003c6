"""General-purpose DataFrame operators that scale to large tables and skewed keys."""
