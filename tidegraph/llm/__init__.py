"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its building blocks, and the job that
applies it to the corpus tables. Nothing else in the library depends on them.
"""
