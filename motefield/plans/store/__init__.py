"""Write and maintenance jobs for the time-series store."""
