"""Spark SQL expression builders.

Expressions are SQL strings, so feature definitions can be module constants that need no SparkSession,
and a projection of hundreds of columns is sent to the JVM in a single call.
"""
