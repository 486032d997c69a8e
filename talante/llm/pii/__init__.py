"""Detect and redact personally identifiable information (PII) using only Spark SQL expressions.

Generators produce overlapping candidate spans (`candidates`). Gradient-boosted trees score each
span on its format and context (`features`), and a threshold per PII type, calibrated on held-out
examples, selects the spans to redact (`detector`). The trees are compiled into an expression, so
the corpus is processed row by row in the JVM, without a shuffle.
"""
