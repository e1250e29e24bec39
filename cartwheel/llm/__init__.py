"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or web pages, as a
``DataFrame -> DataFrame`` function:

* ``near_duplicates``: circulant MinHash near-duplicate groups
* ``toxicity``: noisy-channel deobfuscation and toxicity scores
* ``secrets``: credentials, with weak parts linked by an interval join
* ``packing``: fixed-length token sequences by minimum bin slack
* ``contamination``: test items found inside documents
* ``warc``: web archives written and read as tables of record chunks
* ``compression_quality``: text statistics and compression-ratio bands
* ``licenses``: licence text found with a generalised suffix automaton
* ``html_content``: main text of web pages by belief propagation on the DOM
* ``privacy``: personal data and the terms that reveal it
* ``fingerprints``: SimHash fingerprints and all others within a Hamming radius
* ``hard_negatives``: hard negatives from embeddings with an inverted multi-index
* ``alignment``: where the tokens of two vocabularies end together

``corpus_jobs`` applies them to a folder of tables.
"""
