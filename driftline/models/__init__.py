"""Parameters and baselines fitted on historical data, and the scoring functions that use them."""
