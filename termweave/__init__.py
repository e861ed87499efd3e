"""termweave: term importance in linked web documents, on Spark.

A keyword feed of posts is filtered, the pages its links point to are
collected and reduced to dictionary lemmas, and an index of document,
document-frequency and term-frequency counts answers TF-IDF questions: the
score of a term in a document, the best documents for a term, and the most
characteristic terms of a document. Every step is a DataFrame transformation,
so the same code runs in batch and inside Structured Streaming.
"""

__version__ = "0.1.0"
