"""Scalar expressions built as Spark SQL strings.

The tables here are wide, and the Column API makes several JVM calls per operator, whereas a SQL
string needs only one. Arguments are also SQL expressions: wrap column names with `quoted` and
constants with `literal`.
"""
