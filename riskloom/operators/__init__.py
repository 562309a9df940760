"""DataFrame-to-DataFrame operators: harmonising, profiling, sampling, features, evaluation, scoring."""
