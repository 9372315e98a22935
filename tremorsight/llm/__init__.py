"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` column and a string ``text`` column, and all
operators handle edge cases consistently:

* Null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD.
* A document is identified by its (ID, text) pair. An ID may be null or shared by several texts, and rows
  with the same ID and text are the same document. Null IDs sort last when ranking.
* The output has one row per input row, including duplicates. Empty input produces empty output.
* Other columns are ignored, regardless of name. The ``drop_*`` filters pass them through unchanged.

Documents, lines, shingles and n-grams are compared by 64-bit hash. Intermediate tables are written to
``spark.checkpoint.dir``, so losing an executor only requires rerunning that executor's tasks.
"""
