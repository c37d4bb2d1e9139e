"""strata: Spark jobs over corpora of layered image documents.

A corpus is a set of Parquet tables (documents, layers, channel planes, text
layers, tagged blocks, image resources and saved layer variants).  The
modules here read those tables, derive folder hierarchies and virtual asset
paths, check asset references, apply edit logs, decode pixel planes and read
or write document files, all as DataFrame jobs that scale with the corpus.
"""

__version__ = "0.1.0"
