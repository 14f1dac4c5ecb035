"""cartwright: checkout and cart-event analytics on Spark DataFrames.

Modules:

* ``schemas``: the record types (cart, order line, shipping address,
  shipping status, product sale) and the topic message envelope.
* ``functions``: column expressions (JSON decode and encode, day
  arithmetic, repeatable hash draws, text normalisation).
* ``sources``: reading table dumps and topics, the sales table, the
  delimited text export, and publishing keyed messages.
* ``operators``: reusable DataFrame operators (record de-duplication,
  cart flattening, weighted assignment, graph and itemset mining, ...).
* ``plans``: the named reports and jobs, each a function of
  ``(spark, data_dir)`` that reads the tables it needs.
* ``streaming``: Structured Streaming jobs over the topics.
"""
