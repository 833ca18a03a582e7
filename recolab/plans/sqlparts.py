"""Reusable DuckDB SQL fragments for the statements of what each job computes, kept beside the jobs.

The fragments restate the cleaning rules in SQL over the raw tables, so a job's
result can be compared with an independent statement of what it computes.
"""

from __future__ import annotations

from recolab.functions.text import MONTHS


def _rx(s: str) -> str:
    return s.replace("'", "''")


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def posted_date_sql(expr: str) -> str:
    s = f"regexp_replace(regexp_replace({strip_sql(expr)}, '\\.$', ''), '^Posted\\s*', '')"
    months = "|".join(MONTHS)
    return (
        f"(CASE WHEN regexp_matches({s}, '^({months}) [0-9]{{1,2}}, [0-9]{{4}}$') "
        f"THEN CAST(try_strptime({s}, '%B %d, %Y') AS DATE) END)"
    )


def helpful_votes_sql(expr: str) -> str:
    d = f"regexp_extract(coalesce({expr}, ''), '([0-9]+)', 1)"
    return f"(CASE WHEN {d} <> '' THEN CAST({d} AS BIGINT) ELSE 0 END)"


def text_length_sql(expr: str) -> str:
    return f"CAST(length(coalesce({expr}, '')) AS BIGINT)"


def price_numeric_sql(expr: str) -> str:
    s = strip_sql(f"regexp_replace({expr}, '[$,]', '', 'g')")
    return (
        f"(CASE WHEN {s} IS NULL THEN NULL "
        f"WHEN lower({s}) IN ('free', 'free to play', 'none', 'nan', '') THEN 0.0 "
        f"WHEN regexp_matches({s}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST({s} AS DOUBLE) END)"
    )


def release_year_sql(expr: str) -> str:
    s = strip_sql(expr)
    mons = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
    return (
        f"(CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN year(try_strptime({s}, '%Y-%m-%d')) "
        f"WHEN regexp_matches({s}, '^({mons}) [0-9]{{1,2}}, [0-9]{{4}}$', 'i') THEN year(try_strptime(lower({s}), '%b %d, %Y')) "
        f"WHEN regexp_matches({s}, '^({mons}) [0-9]{{4}}$', 'i') THEN year(try_strptime(lower({s}), '%b %Y')) "
        f"WHEN regexp_matches({s}, '^[0-9]{{4}}$') THEN CAST({s} AS INTEGER) END)"
    )


REVIEWS = (
    "reviews AS (SELECT user_id, r.item_id AS item_id, r.recommend AS recommend, r.review AS review, "
    "r.posted AS posted, r.helpful AS helpful, r.funny AS funny "
    "FROM (SELECT user_id, UNNEST(reviews) AS r FROM user_reviews))"
)

OWNERSHIP = (
    "ownership AS (SELECT user_id, i.item_id AS item_id, i.item_name AS item_name, "
    "i.playtime_forever AS playtime_forever, i.playtime_2weeks AS playtime_2weeks "
    "FROM (SELECT user_id, UNNEST(items) AS i FROM user_library))"
)

POSITIVES = (
    "positives AS (SELECT user_id, item_id, posted, "
    + posted_date_sql("posted")
    + " AS posted_date FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND recommend)"
)


def k_core_ctes(source: str = "positives", min_user: int = 3, min_item: int = 5, rounds: int = 10) -> str:
    """The k-core unrolled: a round that drops nothing is a fixed point, so later rounds change nothing."""
    parts = [f"k0 AS MATERIALIZED (SELECT * FROM {source})"]
    for i in range(1, rounds + 1):
        parts.append(
            f"u{i} AS MATERIALIZED (SELECT * FROM k{i - 1} WHERE user_id IN "
            f"(SELECT user_id FROM k{i - 1} GROUP BY user_id HAVING count(*) >= {min_user}))"
        )
        parts.append(
            f"k{i} AS MATERIALIZED (SELECT * FROM u{i} WHERE item_id IN "
            f"(SELECT item_id FROM u{i} GROUP BY item_id HAVING count(*) >= {min_item}))"
        )
    parts.append(f"core AS MATERIALIZED (SELECT * FROM k{rounds})")
    return ",\n".join(parts)


CORE = "WITH " + ",\n".join([REVIEWS, POSITIVES, k_core_ctes()])

LOO_SPLIT = (
    "split AS (SELECT user_id, item_id, posted_date, "
    "CASE pos WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END AS split FROM ("
    "SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY posted_date DESC NULLS LAST, item_id DESC) AS pos, "
    "count(*) OVER (PARTITION BY user_id) AS n FROM core) WHERE n >= 3)"
)
