"""End-to-end jobs: each reads the raw tables of a warehouse folder and returns
the result as a DataFrame plan (``job(spark, source_dir) -> DataFrame``)."""
