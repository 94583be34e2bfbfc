"""shelfmark: lending-library data work as Spark DataFrame jobs.

The package is layered:

* ``schema`` declares the library tables (types, widths, keys, required columns).
* ``functions`` holds column-expression builders (collation keys, LIKE matching,
  day counts, exact money, salted digests).
* ``operators`` holds DataFrame-to-DataFrame operators: reports, fine assessment,
  integrity checks, mutations with their change propagation, estimates and models.
* ``sources`` reads tables under their declared schemas and writes snapshots.
* ``plans`` holds whole jobs ``job(spark, root, ...)`` that read a folder of
  tables, run operators and, where the job changes data, write a new snapshot.
* ``streaming`` holds Structured Streaming versions of the change-feed jobs.
"""

__version__ = "0.1.0"
