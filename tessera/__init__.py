"""tessera: text, graph, tabular, model and image jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   -- readers and writers (parquet tables, text lines, key/value text, images).
* ``functions`` -- column expressions shared by several operators (tokens, hashing, JSON checks).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (index, PageRank, k-NN, ...).
* ``plans``     -- named queries that bind operators to the input tables of a folder.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- command-line entry points (``python -m tessera.jobs.<name>``).
"""

__version__ = "0.1.0"
