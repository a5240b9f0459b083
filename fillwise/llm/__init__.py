"""Preparing text corpora for language-model training: scans, de-duplication, filters,
packing and token files over tables of documents (``doc_id``, ``text``, ``lang``, ``source``)."""
