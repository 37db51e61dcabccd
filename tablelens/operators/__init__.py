"""DataFrame-to-DataFrame operators: cleaning, encoding, imputation, ordering, profiling,
quantiles, scaling and PCA."""
