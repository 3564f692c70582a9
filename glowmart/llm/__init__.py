"""Preparing web text for language-model training.

Operators over a table of documents (``doc_id``, ``text``): language
identification, near-duplicate groups, removal of repeated passages, benchmark
decontamination, sequence packing, quality and toxicity scoring and licence
notices, plus WARC archives and URL rules for the pages that documents come from.
Nothing outside this subpackage imports it.
"""
