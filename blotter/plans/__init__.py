"""Jobs over stored tables: each reads the tables it needs and returns a DataFrame."""
