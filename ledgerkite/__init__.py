"""ledgerkite: PySpark operators that turn raw, untidy exports into audited business metrics.

The library is a set of ``DataFrame -> DataFrame`` functions:

* ``ledgerkite.sources``   declared raw schemas, table readers, CSV reader and table sinks;
* ``ledgerkite.functions`` column expressions (text, dates, flags, statistics);
* ``ledgerkite.operators`` generic profiling, cleaning, descriptive and inference operators;
* ``ledgerkite.marketplace`` the seller funnel: staging, seller summary, funnel fact, reports;
* ``ledgerkite.outreach``  the screening-outreach call log: cleaning, reach, compliance, tests;
* ``ledgerkite.plans``     jobs over a folder of raw tables, one per published result;
* ``ledgerkite.streaming`` incremental, restart-safe loading of newly exported orders.

Every operator is declarative so Catalyst can push filters and prune columns down to the scan.
"""

__all__ = ["sources", "functions", "operators", "marketplace", "outreach", "plans", "streaming"]
