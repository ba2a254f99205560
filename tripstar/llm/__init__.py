"""Preparing text corpora for language-model training at scale.

Each module holds one operator and, where it is run over the standard corpus
tables, a small job function taking ``(spark, tables_dir)``.
"""
