"""Jobs that score earthquakes and summarise attention for downstream consumers."""
