"""Column expressions shared by the sources, operators and plans."""

from starlens.functions.columns import (
    bin_index,
    half_star,
    lambda_grid,
    seeded_hash,
    split_fixed,
    strip_ws,
    whole_number,
)

__all__ = [
    "bin_index",
    "half_star",
    "lambda_grid",
    "seeded_hash",
    "split_fixed",
    "strip_ws",
    "whole_number",
]
