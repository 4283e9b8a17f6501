"""tessera: Spark-native cleaning, enrichment and validation of market and
country statistics tables.

Subpackages:

* ``functions``: column expressions (guarded division, NaN and infinity handling);
* ``operators``: DataFrame-to-DataFrame operators (gap fills, series windows,
  ratios and shares, exact and approximate quantiles, quality checks);
* ``sources``: CSV input and output, report files;
* ``plans``: the market, country and trade-feed jobs and their queries;
* ``streaming``: the same work kept current from a stream of new rows.
"""

__version__ = "0.1.0"
