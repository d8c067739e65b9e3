"""Column expression helpers that use only Spark's built-in functions.

Scalar helpers take and return Spark SQL strings, because persistent views need SQL text and the
same logic must also work in DataFrame code through ``F.expr``. Aggregates return columns. Invalid
input yields null instead of raising an error, whether or not ANSI mode is enabled.
"""
