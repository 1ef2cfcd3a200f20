"""Jobs and queries: each reads a data folder and returns a DataFrame."""
