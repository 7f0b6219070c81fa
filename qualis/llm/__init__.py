"""Preparation of text corpora for language-model training, written as Spark jobs."""
