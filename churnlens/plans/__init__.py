"""Whole jobs over a folder of raw exports.  Each public function takes
``(spark, source_dir)`` and returns a DataFrame."""
