"""Operators for preparing text corpora: identification, extraction,
near-duplicate joins, search, scoring, mixing, packing and token counts.

Each module holds one operator as DataFrame -> DataFrame functions;
``queries`` applies them to the tables of a data folder.
"""
