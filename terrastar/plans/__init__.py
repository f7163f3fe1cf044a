"""Jobs: each reads the raw tables from a data folder and returns its result as a DataFrame."""
