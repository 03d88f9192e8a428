"""Preparing text corpora for language-model training.

Each module is one operator on a DataFrame of documents or web pages:

* ``decontaminate``  benchmark passages inside documents
* ``licenses``       licence notices matched against template markup
* ``extract``        main text of web pages, from templates deduced per host
* ``repetition``     repeated passages inside one document, and a quality verdict
* ``reputation``     allow and block rules for urls, and host reputation
* ``mixing``         token budgets per source and the share of each document
* ``substrings``     long byte strings that occur more than once in the corpus
* ``language``       language of a text
* ``tokenstore``     token ids in compressed blocks
* ``simhash``        groups of documents with close SimHash fingerprints
* ``toxicity``       toxicity of a text by its nearest labelled examples
* ``infill``         training texts whose middle part stands behind the suffix
* ``prefixtrie``     openings that conversations share

``reports`` applies them to the tables in one folder.
"""
