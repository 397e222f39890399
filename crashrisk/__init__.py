"""crashrisk: road-crash record analytics on Spark.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame operators), ``ml`` (vocabularies, the
naive Bayes fatality model, metrics), ``plans`` (end-to-end jobs over a data
folder) and ``streaming`` (Structured Streaming jobs).
"""
