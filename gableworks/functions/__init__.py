"""Column expressions, returned as Spark SQL strings for ``selectExpr``, ``where`` and ``F.expr``."""
