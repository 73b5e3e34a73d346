"""DataFrame operators: current versions, split, quantiles, features, model, metrics, triage, reports."""
