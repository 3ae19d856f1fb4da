"""End-to-end analyses. Each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the four wide tables as ``<name>.parquet``.
"""
