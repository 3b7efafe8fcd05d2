"""Domain-agnostic DataFrame operators.

They are designed for skewed data: one key, or one group of duplicate rows, may make up a third of a
table, and such a group is never sent to a single task. Operators that need input statistics run
Spark jobs eagerly when called, like an MLlib ``fit``.
"""
