"""Readers and parsers for the catalogue, the rating snapshot and deliveries."""

from starlens.sources.catalogue import load_movies, parse_movie_lines, read_movie_text
from starlens.sources.deliveries import parse_rating_lines, read_rating_text
from starlens.sources.snapshot import clean_ratings, rating_quality_report

__all__ = [
    "parse_movie_lines",
    "parse_rating_lines",
    "read_movie_text",
    "read_rating_text",
]
