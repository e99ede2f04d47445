"""Machine learning: global models fitted with MLlib and per-symbol models fitted in Spark tasks."""
