"""End-to-end jobs. Each ``job(spark, data_dir)`` reads the tables it needs from ``data_dir``."""
