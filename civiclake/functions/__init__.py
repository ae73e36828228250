"""Spark SQL expression builders for scalar transformations.

Each function takes a SQL string, usually a column name, and returns a SQL string for
``selectExpr`` or ``F.expr``. Strings are used instead of ``Column`` objects because persistent
views can only be defined in SQL. This lets the warehouse views and the DataFrame jobs share one
definition of each transformation.

An argument may be repeated in the generated SQL, so pass columns, not expensive expressions.
"""
