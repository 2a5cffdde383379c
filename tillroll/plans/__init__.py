"""Jobs: operators wired to stored tables, runnable as ``job(spark, folder)``."""
