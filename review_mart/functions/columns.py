"""Built-in column expressions used across the library.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the delivery and comment reports (the mart's output vocabulary).
LATE = "Livraison en retard"
ON_TIME = "Livraison à temps"
EARLY = "Livraison en avance"
UNKNOWN_DELIVERY = "Date livraison inconnue"
WITH_COMMENT = "Avec commentaire"
WITHOUT_COMMENT = "Sans commentaire"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_city(c: Column | str) -> Column:
    """Lower-case a city after stripping plain spaces (U+0020) at both ends.

    Tabs, no-break spaces and accents are content and stay.
    """
    return F.lower(F.trim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True for a string that is empty or made only of U+0020 spaces."""
    return F.trim(_col(c)) == F.lit("")


def blank_or_null(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | is_blank(c)


def text_length(c: Column | str) -> Column:
    """Characters (code points) after removing trailing U+0020 spaces."""
    return F.length(F.rtrim(_col(c)))


def rounded_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero, computed exactly.

    ``num`` and ``den`` are integral.  The quotient is rounded with integer
    arithmetic, so no binary floating point error can move a value across a
    rounding boundary however many rows were summed.  NULL when ``den`` is 0
    or NULL.
    """
    num = _col(num).cast("long")
    den = _col(den).cast("long")
    scale = 10**places
    top = F.abs(num) * (2 * scale) + den
    units = F.call_function("div", top, F.nullif(den * 2, F.lit(0)))
    signed = F.when(num < 0, -units).otherwise(units)
    return F.when(den > 0, signed / F.lit(scale))


def rounded_mean(c: Column | str, places: int = 2) -> Column:
    """Aggregate: mean of the non-NULL integral values, rounded half away from zero."""
    c = _col(c)
    return rounded_ratio(F.sum(c), F.count(c), places)


def satisfaction(score: str = "review_score", review_id: str = "review_id") -> list[Column]:
    """The two measures every satisfaction report shows.

    ``note_moyenne`` averages the score over fact rows, so a review weighs as
    many times as it has items; ``nombre_avis`` counts distinct reviews.
    """
    return [
        rounded_mean(score).alias("note_moyenne"),
        F.count_distinct(F.col(review_id)).alias("nombre_avis"),
    ]


def delivery_status(delay: Column | str = "delivery_delay_days") -> Column:
    d = _col(delay)
    return (
        F.when(d > 0, F.lit(LATE))
        .when(d == 0, F.lit(ON_TIME))
        .when(d < 0, F.lit(EARLY))
        .otherwise(F.lit(UNKNOWN_DELIVERY))
    )


def comment_type(has_comment: Column | str = "has_comment") -> Column:
    return F.when(_col(has_comment) == 1, F.lit(WITH_COMMENT)).otherwise(F.lit(WITHOUT_COMMENT))
