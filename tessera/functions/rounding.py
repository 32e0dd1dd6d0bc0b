"""Two-decimal number text under the two rounding rules the reports use.

* Python rule (``f"{x:.2f}"``): round the exact binary value of the double, ties to even.
  3.125 -> 3.12, 2.675 -> 2.67, 4.025 -> 4.03.
* Java rule (``String.format("%.2f", x)``): take the shortest decimal text that reads back as
  the same double and round it half up.  3.125 -> 3.13, 2.675 -> 2.68.

Both are pure column expressions, so report formatting stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def python_hundredths(x: Column | str) -> Column:
    """round(x, 2) * 100 as a long, with Python's rule.

    With ``k = floor(100 x)`` the answer is ``k`` or ``k + 1`` depending on the sign of
    ``200 x - (2k + 1)``.  That difference is evaluated without rounding error by splitting x
    into a 24-bit head (so ``200 * head`` is exact) and a small tail: any rounding left in
    ``200 * tail`` is far below the smallest non-zero value the difference can take.
    """
    x = _col(x)
    k = F.floor(x * 100).cast("long")
    head = x.cast("float").cast("double")
    diff = (head * 200 - (k * 2 + 1).cast("double")) + (x - head) * 200
    up = (diff > 0) | ((diff == 0) & (F.pmod(k, F.lit(2)) == 1))
    return k + F.when(up, 1).otherwise(0)


def _hundredths_text(h: Column) -> Column:
    magnitude = F.abs(h)
    return F.concat(
        F.when(h < 0, F.lit("-")).otherwise(F.lit("")),
        (magnitude / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(magnitude, F.lit(100)).cast("string"), 2, "0"),
    )


def python_2f(x: Column | str) -> Column:
    """Text of x with two decimals, rounded the Python way."""
    return _hundredths_text(python_hundredths(x))


def python_short(x: Column | str) -> Column:
    """Text of Python's ``str(round(x, 2))``: at most two decimals, trailing zeros dropped but
    one kept (3.5, 4.0, 3.17)."""
    h = python_hundredths(x)
    magnitude = F.abs(h)
    whole = (magnitude / 100).cast("long").cast("string")
    cents = F.pmod(magnitude, F.lit(100))
    fraction = (
        F.when(cents == 0, F.lit("0"))
        .when(F.pmod(cents, F.lit(10)) == 0, (cents / 10).cast("long").cast("string"))
        .otherwise(F.lpad(cents.cast("string"), 2, "0"))
    )
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(h.isNotNull(), F.concat(sign, whole, F.lit("."), fraction))


def java_2f(x: Column | str) -> Column:
    """Text of x with two decimals, rounded the Java way (Spark's ``format_string`` is Java's).

    Null stays null: Java's formatter would print it as ``"null"`` cut to the precision.
    """
    column = _col(x)
    return F.when(column.isNotNull(), F.format_string("%.2f", column))
