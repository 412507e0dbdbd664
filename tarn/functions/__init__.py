"""Scalar SQL expression builders.

Each function takes column names or Spark SQL expressions as strings and returns a Spark SQL
expression for use in `selectExpr`, `where` or `F.expr`. All expressions run inside the JVM.
"""
