"""Subscription, account ledger and retail sales analytics on Apache Spark.

Each layer depends only on the layers listed before it:

* ``functions``: column expressions.
* ``sources``: table schemas, readers and writers.
* ``operators``: generic DataFrame transformations.
* ``plans``: business analyses.
* ``jobs``: batch jobs that write their results to storage.
* ``streaming``: jobs that update tables incrementally as files arrive.
"""
