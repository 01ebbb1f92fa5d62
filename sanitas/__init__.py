"""sanitas: food-safety inspection analytics on Spark.

The package turns raw, landed inspection records into a cleaned inspection
table and answers the questions a health department asks of it: which
violations are cited most, where and when, which places are at risk of
failing their next visit, and which inspections an inspector should look at
first.  Everything is expressed as lazy DataFrame operators so that Catalyst
plans whole chains at once.

Layout:
    functions/   column-expression helpers (text, codes, numbers, similarity)
    sources/     readers and writers (landing area, tables, lookups, reports)
    operators/   DataFrame -> DataFrame domain operators
    plans/       named jobs that read the tables under a root and compose operators
    streaming/   incremental ingest and stage-event deduplication
"""

__all__ = ["rules", "schemas"]
