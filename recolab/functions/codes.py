"""Fixed vocabularies of the explicit-feedback data: coded demographics and film genres."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age codes of the rating users and their labels.
AGE_LABELS = {
    1: "Under 18",
    18: "18-24",
    25: "25-34",
    35: "35-44",
    45: "45-49",
    50: "50-55",
    56: "56+",
}

# Occupation labels for codes 0 to 20, in code order.
OCCUPATION_LABELS = [
    "other", "academic/educator", "artist", "clerical/admin", "college/grad student",
    "customer service", "doctor/health care", "executive/managerial", "farmer", "homemaker",
    "K-12 student", "lawyer", "programmer", "retired", "sales/marketing", "scientist",
    "self-employed", "technician/engineer", "tradesman/craftsman", "unemployed", "writer",
]

# The 18 film genres, in the fixed order of the genre flags and feature vectors.
GENRES = [
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama",
    "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
]

# Gender letters as numbers in the feature vectors.
GENDER_CODES = {"F": 0, "M": 1}


def _lookup(mapping: dict, col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, c)


def age_label(col: Column | str) -> Column:
    return _lookup(AGE_LABELS, col)


def occupation_label(col: Column | str) -> Column:
    return _lookup(dict(enumerate(OCCUPATION_LABELS)), col)


def gender_code(col: Column | str) -> Column:
    return _lookup(GENDER_CODES, col)


def genre_list(col: Column | str) -> Column:
    """Split a pipe-separated genre text (the pipe in a class: split takes a regex)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, "[|]", -1)


def genre_flags(list_col: Column) -> Column:
    """18 integers, 1 where the exact genre name is in the list."""
    return F.array(*[F.array_contains(list_col, g).cast("int") for g in GENRES])
