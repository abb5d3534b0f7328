"""DataFrame operators: profile, prepare, sample, fit, predict and evaluate."""
