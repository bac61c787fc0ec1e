"""Row-level expressions. Most return Spark SQL strings for use with ``selectExpr`` or ``expr``."""
