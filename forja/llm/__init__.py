"""Preparation of text corpora for language-model training.

One operator per module: exact and near de-duplication of documents, repeated-passage
removal, line templates, toxicity scoring, token counts, token files, source mixing and
sequence packing. ``queries`` applies each of them to a folder of tables.
"""
