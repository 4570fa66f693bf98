"""Operators that prepare text for language-model training: near-duplicate and line removal,
source mixing, quality and language models, retrieval, URL and personal-data filters, benchmark
decontamination and token counts.

Each module holds one operator with its own interface over any DataFrame that has an identifier
and a text column; ``queries`` applies them to a folder of tables.
"""
