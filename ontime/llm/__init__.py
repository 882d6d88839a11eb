"""Text-corpus preparation for language models, as Spark jobs.

Each module holds one operator on DataFrames of documents, pages or
vectors; ``queries`` applies them to the tables of a data folder.
"""
