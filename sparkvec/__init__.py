"""Vector search and vector analytics as Spark DataFrame jobs.

Subpackages:

* ``functions``: Column expressions (distances, vector arithmetic, half
  precision, sparse and binary vectors).
* ``sources``: declared table schemas, loaders, validation and exports.
* ``operators``: search, joins, aggregates, graph components, indexes.
* ``plans``: the end-to-end jobs over the article store tables.
* ``streaming``: the same jobs run continuously over arriving feeds.
"""

__version__ = "0.1.0"
