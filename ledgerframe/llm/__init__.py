"""Operators that prepare text for language-model training, each one a Spark job.

Nothing else in the library depends on this subpackage. ``jobs`` holds ready-made
runs over a folder of tables; the other modules hold the operators themselves.
"""
