"""Jobs and queries. Each public query takes (spark, root) where ``root`` is the
folder of landed Parquet tables, and returns a lazy DataFrame."""
