"""Preparation of text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
explicit parameters; ``chorus.llm.queries`` applies them to the tables of a
folder. Nothing outside this subpackage imports it.
"""
