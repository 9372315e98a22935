"""Jobs that plan fetches and load landed data into the raw layer."""
