"""Jobs over a folder of tables: each takes (spark, tables folder) and returns a DataFrame."""
