"""Spark SQL expression builders. The expressions are evaluated entirely in the JVM.

Each function takes SQL expression strings, usually plain column names, and returns one. They can be
nested freely, including inside lambdas, and passed directly to `selectExpr`, `where` or `F.expr`.
"""
