"""Jobs: each takes the folder of input tables and returns a DataFrame."""
