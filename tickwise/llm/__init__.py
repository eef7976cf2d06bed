"""Operators for preparing language-model training data: text extraction, classifiers,
near-duplicate removal, source mixing, packing and vector search, all as Spark jobs."""
