"""listingflow: a classified-listings crawl pipeline expressed as Spark jobs.

Fetched index pages become a deduplicated URL frontier (upserted snapshot by
snapshot); fetched listing pages become raw records; raw records are cleaned
per category and loaded, insert-if-absent, into one table per category.

Layout:

* ``sources``    -- declared schemas, table readers, the fetched-page filter.
* ``functions``  -- column expressions (URL resolution, text rules, UTC time)
                    and the small HTML field reader used inside Arrow batches.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- runnable jobs and reports taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming forms of the harvest and the loads.
"""

__all__ = ["constants"]
