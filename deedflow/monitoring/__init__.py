"""Reports that monitor the health of the source feed and the load over time."""
