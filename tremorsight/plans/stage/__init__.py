"""Jobs that clean, deduplicate and align raw rows."""
