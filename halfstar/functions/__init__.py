"""Scalar expressions shared by the operators.

Expressions are Spark SQL strings, so they compose with each other and with ``selectExpr`` and
``where``, and a large generated expression needs only one JVM call.
"""
