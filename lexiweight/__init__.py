"""Term weighting for large text collections on Spark.

Turns folders of text files, or tables of listed files and scanned lines, into
term counts, document lengths, document frequencies and TF-IDF scores, and
writes ordered score reports. Every step is a DataFrame transformation built
from Spark's own functions.
"""
