"""Sales analytics on Spark: star join, share, average, growth and ranking reports."""
