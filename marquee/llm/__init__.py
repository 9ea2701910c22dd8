"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with a ``text`` column and, where documents need an identifier, a ``doc_id``. Spark
partitions and shuffles the data; within a task, NumPy and Arrow process a few megabytes of text at a time.
Every operator decodes invalid UTF-8 bytes as U+FFFD. Nothing else in the library depends on this package.
"""
