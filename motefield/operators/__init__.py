"""General-purpose operators that Spark either lacks or would run in a single task for a hot key."""
