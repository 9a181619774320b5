"""Column expressions built from native Spark functions, so they run inside the JVM.

Columns are passed by name. Larger expressions are written in SQL, which needs a single Py4J call instead of
one per operator.
"""
