"""Operators that turn a web corpus into training data for language models.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column. Other columns pass
through unless an operator adds a column of the same name, which overwrites them. Intermediate
tables are written to ``spark.checkpoint.dir``, so results survive the loss of any executor.
"""
