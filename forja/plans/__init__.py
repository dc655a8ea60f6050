"""End-to-end jobs. Each job is a function of ``(spark, tables_dir)`` that reads the
raw tables it needs from that folder (one ``<table>.parquet`` per table) and returns
a DataFrame; the DataFrame-level steps it is built from are public too."""
