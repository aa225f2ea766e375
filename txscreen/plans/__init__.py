"""Jobs and queries: each public function takes (spark, data_dir), reads the
stored tables under data_dir and returns a DataFrame."""
