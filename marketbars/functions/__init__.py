"""Column-level building blocks: pure `Column -> Column` expressions.

Everything here stays inside Spark's JVM expression engine (no Python UDFs),
so it composes into whole-stage code generation and window operators.
"""
