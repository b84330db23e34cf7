"""Column expressions shared by the warehouse jobs.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation with no Python in the data path.
"""
