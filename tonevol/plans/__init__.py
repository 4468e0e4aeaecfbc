"""The study's jobs. Functions named ``*_job`` take (spark, data_dir) and return a DataFrame."""
