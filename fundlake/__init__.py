"""fundlake: private-fund portfolio analytics as Spark DataFrame jobs.

From raw fund events (commitments, calls, distributions, valuations of our
stake) and portfolio-company valuations, the package builds cleaned ledgers,
fund / company / calendar dimensions, fund NAV over time, ownership shares and
company-level NAV by ownership (Method 1) and by pro-rata allocation
(Method 2), plus data-quality, reconciliation and feed-monitoring checks.

Every operator is a function from DataFrames to a lazy DataFrame; nothing is
collected to the driver. Sub-packages:

* ``functions``  column expressions: parsing, trimming, keys, rounding
* ``sources``    table readers, landing-file ingestion, gold-table sinks
* ``operators``  staging, valuations, flows, NAV, ownership, dimensions,
                 calendar, company NAV, quality and monitoring operators
* ``plans``      composed jobs: the warehouse build, incremental refresh and
                 one job per published report
* ``streaming``  Structured Streaming jobs over arriving extract rows
"""

__version__ = "0.1.0"
