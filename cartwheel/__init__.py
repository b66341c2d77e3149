"""cartwheel: the load, clean, change-data and mart jobs of an online shop, on Spark.

Layers follow the usual warehouse split:

* RAW      -- files as landed (CSV orders and items, Parquet customers, JSON
              products and web events), typed but otherwise untouched;
* STAGING  -- cleaned, typed tables kept current by applying change batches;
* MARTS    -- daily revenue, top products and customer cohorts, plus the
              dashboard and analytics queries that read them.

Every operator takes and returns DataFrames; jobs take a session and paths.
"""

__version__ = "0.1.0"
