"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions run inside whole-stage code generation and
never leave the JVM.
"""
