"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents (or pages): quality
rules, near-duplicate groups, benchmark decontamination, source mixing,
sharding, licence scans, language-model scores, language identification,
main-text extraction and WARC archives. ``queries`` applies them to named tables.
"""
