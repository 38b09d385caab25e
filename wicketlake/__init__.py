"""A ball-by-ball cricket warehouse on Spark: from downloaded files to tested marts and reports."""
