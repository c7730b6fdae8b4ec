"""Reusable DataFrame operators: upsert winners, exact stratified holdouts,
rankings with ties, histograms, seeded key samples, pivots, group filters
and heavy hitters."""
