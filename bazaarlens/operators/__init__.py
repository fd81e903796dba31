"""DataFrame-in, DataFrame-out operators for each analysis step."""
