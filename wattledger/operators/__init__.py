"""DataFrame transformations used by the loading and serving jobs."""
