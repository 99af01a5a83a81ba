"""caudal: hydrology and climate time-series analytics on Spark DataFrames.

The package ingests raw feeds (a climate index landed as text, reservoir master
data landed as JSON responses, daily stored-energy and inflow publications and
outside volume forecasts), keeps current per-day tables from revised
publications, builds per-reservoir and per-region feature tables, and analyses
them: profiles, decompositions, rolling and lagged correlations, Granger tests,
collinearity and outlier diagnostics, and forecast and model evaluation.

Layout:

* ``functions``: column expressions (key normalisation, value maps, dates).
* ``sources``: readers and writers (feed tables, text, JSON, workbooks, zones).
* ``operators``: general ``DataFrame -> DataFrame`` operators over keyed series.
* ``plans``: the hydrology jobs composed from the operators.
* ``streaming``: Structured Streaming ingestion of publications.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
