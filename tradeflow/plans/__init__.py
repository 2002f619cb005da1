"""Business reports and jobs, each a function ``(spark, data_dir, **parameters)``."""
