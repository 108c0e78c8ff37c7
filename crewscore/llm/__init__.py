"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator; ``jobs`` applies them to a folder of tables.  Texts are
handled whole, a missing text counts as empty, and nothing here keeps more than one bounded
slice of documents, one index shard or one document in a worker's memory.
"""
