"""The jobs, each a function of (spark, data_dir), and their reference SQL."""
