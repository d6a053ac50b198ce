"""Shared helper functions for operators.

Column expressions are Spark SQL strings throughout the package: each helper takes SQL expressions and returns one.
Spark parses a whole SQL expression in one call, whereas a ``Column`` tree costs several JVM calls per node.
"""
