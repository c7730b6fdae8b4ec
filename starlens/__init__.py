"""starlens: analytics over user-movie star ratings, written as Spark DataFrame jobs.

The package loads raw catalogue and rating files, validates and deduplicates
ratings, profiles the data, makes exact seeded stratified holdouts, fits
global-mean, movie-effect and user-effect baselines (plain and penalized),
tunes the penalty over a whole grid in one Spark plan, scores and ranks
models and movies, and keeps tables current from streamed rating deliveries.
"""

__all__ = ["__version__"]
__version__ = "0.4.0"
