"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings, usually column names, and returns an expression string. The results
can be nested or passed to ``selectExpr``, ``where`` or ``F.expr``, and are evaluated in the JVM.
"""
