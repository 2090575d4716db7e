"""Preparation of text corpora for language models, as Spark jobs."""
