"""Statistical models of attention, measured in pageviews."""
