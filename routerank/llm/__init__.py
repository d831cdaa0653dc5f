"""Training-data operators over text corpora and embedding tables.

Every operator reads ``doc_id`` and ``text`` (and ``source`` or ``lang`` where it says so) and ignores
other columns. NULL text counts as the empty text. Intermediate tables go to fresh folders under
``spark.checkpoint.dir``, so a lost executor costs a re-read, not a recomputation of the plan.
"""
