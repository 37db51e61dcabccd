"""tablelens: distributed preparation, profiling and principal component analysis of wide tables.

Everything row-level runs as Spark DataFrame work: cleaning, binning, encoding, imputation,
group summaries, exact and approximate quantiles, correlations, standardisation and PCA.
Only model-sized results (bin edges, small dictionaries, per-cell statistics, d x d moment
matrices) ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
