"""Corpus preparation for language-model training: scoring, filtering, deduplication, packing and sharding.

Every operator takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, all operators follow these rules:

* null text is treated as an empty string, and long text is never truncated;
* every input row produces a result, including duplicate rows and rows with a null ``doc_id``;
* empty input produces an empty result with the usual schema;
* extra columns never affect the result, regardless of their names: reports drop them and filters preserve them.
"""
