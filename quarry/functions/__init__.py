"""Column-level building blocks: cleaning, parsing, tokens and geometry.

All of them return Spark ``Column`` expressions made of built-in functions, so
they stay inside whole-stage code generation.
"""
