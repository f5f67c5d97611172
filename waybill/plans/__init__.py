"""The named reports and jobs. Each report is a function ``(spark, base_dir, **parameters)``
returning a DataFrame over the tables stored in ``base_dir``."""
