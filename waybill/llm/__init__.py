"""Operators that turn a crawl into training data for language models.

Each module holds one operator. Spark reads, partitions and shuffles; the work
inside a task runs on whole Arrow batches with numpy. Nothing outside this
subpackage imports it.
"""
