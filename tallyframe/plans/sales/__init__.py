"""Sales reports: rankings, segments, daily trends and the combined analytics report."""
