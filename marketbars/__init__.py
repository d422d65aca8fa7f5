"""marketbars: clean, enrich, check and load daily market bars with Spark."""
