"""DataFrame operators: cleansing, ordering, dimensional modelling, queries, profiling, reports, synthetic data."""
