"""Column functions: word splitting, text analysis, lenient JSON and time helpers.

Every function returns a ``Column`` built from Spark built-ins, so it runs inside
whole-stage code generation with no Python on the executors.
"""
