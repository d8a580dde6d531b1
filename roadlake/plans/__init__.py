"""Jobs: one function of (spark, base) per job over a folder of tables."""
