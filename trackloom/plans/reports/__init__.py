"""Rankings, summaries and estimates over a catalog."""
