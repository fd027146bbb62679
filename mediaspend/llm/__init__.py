"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies the operators to the tables of a data folder.
"""
