"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; :mod:`quarry.llm.jobs`
applies them to the tables of a folder.
"""
