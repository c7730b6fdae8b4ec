"""Small column builders. All of them are built-in Spark expressions, so they
stay inside whole-stage code generation; none calls back into Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# space, tab, line feed, carriage return, form feed, vertical tab
WHITE_SPACE = " \t\n\r\f\u000b"
DIGITS = "0123456789"


def strip_ws(c: ColumnOrName) -> Column:
    """Remove white space around a string (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _non_digits(s: Column) -> Column:
    return F.translate(s, DIGITS, "")


def whole_number(c: ColumnOrName) -> Column:
    """Text of ASCII digits only, surrounding white space ignored, as BIGINT.

    Anything else (signs, decimals, words, empty text, values past the BIGINT
    range) gives NULL. The checks are character translations, not regular
    expressions. The cast ignores white space around a number and makes NULL of empty text.
    """
    return F.when(_non_digits(strip_ws(c)) == "", _col(c).try_cast("bigint"))


def decimal_text(c: ColumnOrName) -> Column:
    """Text of digits with an optional '.' and digits, as DOUBLE, else NULL."""
    s = strip_ws(c)
    rest = _non_digits(s)
    shape = (rest == "") | ((rest == ".") & ~s.startswith(".") & ~s.endswith("."))
    return F.when(shape, _col(c).try_cast("double"))


def half_star(c: ColumnOrName) -> Column:
    """True when a rating is one of 0.5, 1, 1.5, ..., 5."""
    r = _col(c)
    return (r >= 0.5) & (r <= 5.0) & ((r * 2) == F.floor(r * 2))


def in_star_range(c: ColumnOrName) -> Column:
    """True when a rating is not NULL and lies from 0.5 to 5 inclusive."""
    r = _col(c)
    return r.isNotNull() & (r >= 0.5) & (r <= 5.0)


def split_fixed(c: ColumnOrName, sep: str, n: int) -> list[Column]:
    """Cut a string at the first n-1 separators into exactly n pieces.

    The last piece keeps any later separators, and missing pieces are ''.
    """
    parts = F.split(_col(c), sep, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def seeded_hash(seed: int, *cols: ColumnOrName) -> Column:
    """Hex md5 of 'seed:c1:c2...'. It orders rows pseudo-randomly, depends only
    on the seed and the key values, and is the same in any SQL engine with md5."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[_col(c).cast("string") for c in cols]))


def bin_index(x: ColumnOrName, lo: ColumnOrName, hi: ColumnOrName, bins: int) -> Column:
    """Equal-width bin of x between lo and hi, 0..bins-1.

    A value on an edge goes to the upper bin; the maximum goes to the last one.
    Rounding to 9 places keeps values that sit on an edge stable against
    floating-point noise. All values go to bin 0 when lo equals hi.
    """
    x, lo, hi = _col(x), _col(lo), _col(hi)
    raw = F.floor(F.round((x - lo) / (hi - lo) * bins, 9))
    return (
        F.when(hi == lo, F.lit(0))
        .otherwise(F.least(raw, F.lit(bins - 1)))
        .cast("int")
    )


def lambda_grid(start: float = 0.0, stop: float = 10.0, step: float = 0.5) -> list[float]:
    """Inclusive penalty grid, by default 0, 0.5, ..., 10 (21 values)."""
    count = int(round((stop - start) / step)) + 1
    return [start + i * step for i in range(count)]
