"""Jobs over the film catalogue and the order lines, each a function of (spark, data folder)."""
