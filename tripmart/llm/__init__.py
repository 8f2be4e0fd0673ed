"""Preparing text corpora for language-model training: filtering, deduplication, mixing,
tokenizing and sharding of documents as Spark jobs.

Each module holds one operator with its own interface, and a job of ``(spark, folder)`` that
applies it to a whole stored table.
"""
