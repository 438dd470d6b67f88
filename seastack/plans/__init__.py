"""Jobs: each reads the archive tables from a folder and returns a DataFrame."""
