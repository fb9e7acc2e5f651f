"""Column-to-Column expressions: numbers, dates, text and location rules.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.
"""
