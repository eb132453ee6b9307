"""Training-data preparation over text, page and vector tables.

Each module holds one operator with a general interface (any DataFrame with
the named columns) and a thin query that applies it to its whole table:
quality and toxicity scoring, main-text extraction, secret scanning, URL
verdicts, near-duplicate grouping of texts and vectors, nearest-neighbour
search, clustering, mixing of sources, sequence packing, a token index and a
dataset manifest. Nothing else in the library imports this package.
"""
