"""Column expressions that clean the free-text fields of the review logs and catalogue.

All of them are built from Spark SQL functions, so they run inside whole-stage
codegen and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, as written in review 'Posted …' texts.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# Three-letter English month abbreviations used in catalogue release dates.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Price texts (after removing '$' and ',', trimming and lower-casing) that mean zero.
FREE_PRICE_TEXTS = ["free", "free to play", "none", "nan", ""]

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Trim leading and trailing white space, tabs and line breaks included (``trim`` keeps tabs)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def posted_date(col: Column | str) -> Column:
    """'Posted November 5, 2011.' -> date; texts without a year, empty or null -> null."""
    s = strip_ws(col)
    s = F.regexp_replace(s, r"\.$", "")
    s = F.regexp_replace(s, r"^Posted\s*", "")
    pattern = r"^(" + "|".join(MONTHS) + r") [0-9]{1,2}, [0-9]{4}$"
    parsed = F.to_date(F.try_to_timestamp(s, F.lit("MMMM d, yyyy")))
    return F.when(s.rlike(pattern), parsed).cast("date")


def first_digit_run(col: Column | str) -> Column:
    """The first run of ASCII digits as a long, else 0 ('1,234 of 1,500' gives 1)."""
    digits = F.regexp_extract(F.coalesce(_c(col), F.lit("")), r"([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("long")), F.lit(0).cast("long"))


def text_length(col: Column | str) -> Column:
    """Characters (code points) of a text; null counts as the empty text."""
    return F.length(F.coalesce(_c(col), F.lit(""))).cast("long")


def has_text(col: Column | str) -> Column:
    return F.coalesce(strip_ws(col) != "", F.lit(False))


def price_numeric(col: Column | str) -> Column:
    """Mixed price text -> double: '$1,299.50' 1299.5, free texts 0, other words null."""
    s = strip_ws(F.regexp_replace(_c(col), r"[$,]", ""))
    return (
        F.when(s.isNull(), F.lit(None))
        .when(F.lower(s).isin(*FREE_PRICE_TEXTS), F.lit(0.0))
        .when(s.rlike(_DECIMAL), s.try_cast("double"))
        .cast("double")
    )


def is_free(price: Column | str) -> Column:
    """True exactly when the numeric price is 0; false for null."""
    return F.coalesce(_c(price) == 0, F.lit(False))


def release_year(col: Column | str) -> Column:
    """Year of a free-form release date in the first matching form, else null.

    Forms: 'YYYY-MM-DD'; 'Mon D, YYYY' (three-letter month, any case); 'Mon YYYY';
    a bare 'YYYY'.  Calendar-invalid dates give null.
    """
    s = strip_ws(col)
    months = "|".join(MONTH_ABBREVIATIONS)
    mon_day_year = rf"(?i)^({months}) [0-9]{{1,2}}, [0-9]{{4}}$"
    mon_year = rf"(?i)^({months}) [0-9]{{4}}$"
    iso = F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))
    mdy = F.try_to_timestamp(F.initcap(s), F.lit("MMM d, yyyy"))
    my = F.try_to_timestamp(F.initcap(s), F.lit("MMM yyyy"))
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.year(iso))
        .when(s.rlike(mon_day_year), F.year(mdy))
        .when(s.rlike(mon_year), F.year(my))
        .when(s.rlike(r"^[0-9]{4}$"), s.cast("int"))
        .cast("int")
    )


def iso_month(col: Column | str) -> Column:
    """First day of the month of a 'YYYY-MM-DD' text; unparseable -> null."""
    d = F.to_date(F.try_to_timestamp(_c(col), F.lit("yyyy-MM-dd")))
    return F.trunc(F.when(_c(col).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), d), "month")


def recommend_label(col: Column | str) -> Column:
    """recommend boolean -> 1.0 / 0.0 / null."""
    return _c(col).cast("double")
