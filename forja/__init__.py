"""forja: batch data preparation on Spark.

The package is a set of composable DataFrame functions grouped by concern:

* ``forja.sources``   readers, writers and the entity extraction interface;
* ``forja.functions`` ``Column -> Column`` building blocks (text cleaning, JSON typing);
* ``forja.operators`` ``DataFrame -> DataFrame`` operators (conformance, snapshots,
  page assembly, chunking, audio joining, record validation);
* ``forja.plans``     end-to-end jobs that read a folder of tables and return a DataFrame;
* ``forja.streaming`` Structured Streaming versions of the incremental jobs.

Every operator is declarative so that Catalyst can prune columns, push filters into
the Parquet scan and pick join strategies at run time (adaptive execution).
"""

__version__ = "0.1.0"
