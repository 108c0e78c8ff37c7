"""crewscore: exposure analytics for emergency medical services on Apache Spark.

The library counts how often each paramedic attends potentially traumatic calls
(arrests, child arrests, trauma bypasses) so that a service can offer support
early.  Every transform takes and returns a lazy DataFrame; only the loaders and
the streaming ingest write anything.

Modules:
    functions  -- column expressions (ages, months, names, exact rounding, CSV text)
    operators  -- reusable relational steps (crew seats, rule classification, ranking)
    sources    -- tables on disk, landed CSV lines, CSV export, JDBC, the warehouse
    plans      -- the reports and checks, each one a DataFrame -> DataFrame function
    loading    -- validation, quarantine and insert-if-absent loading of landed drops
    streaming  -- continuous ingest of landed drops and a continuously republished score
    jobs       -- one function per report taking (spark, tables_dir)
"""

__version__ = "0.1.0"
