"""Cold-start lists from short shelves equal a ranking of all films of the segment."""

from __future__ import annotations

import random

from recolab.functions.codes import GENRES
from recolab.operators.features import RAW_FEATURES
from recolab.plans.explicit import HIGH_RATING, LIKED_BOOST, recommend_cold


def test_lists_equal_a_full_ranking(spark):
    draw = random.Random(9)
    films = {i: draw.sample(GENRES[:6], draw.randint(1, 3)) for i in range(80)}
    home = {u: u % 2 for u in range(60)}
    ratings = [(u, i, draw.randint(1, 5)) for u in home for i in draw.sample(range(80), 25)]
    liked = [[], GENRES[:1], GENRES[2:5], ["Unknown"], None, GENRES[5:6]]
    place = [[-1.0] * len(RAW_FEATURES), [1.0] * len(RAW_FEATURES)]
    profiles = [(2 * k + s, g, True, place[s]) for k, g in enumerate(liked) for s in (0, 1)] + [(99, [], False, None)]
    found = recommend_cold(
        spark.createDataFrame(profiles, "profile_id int, liked_genres array<string>, known boolean, features array<double>"),
        spark.createDataFrame(list(enumerate(place)), "segment int, center array<double>"),
        spark.createDataFrame(ratings, "user_id int, item_id int, rating int"),
        spark.createDataFrame(list(home.items()), "user_id int, segment int"),
        spark.createDataFrame([(i, f"film {i}", "|".join(g)) for i, g in films.items()], "item_id int, title string, genres string"),
        n=7,
    ).collect()
    lists = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        lists.setdefault(r.profile_id, []).append((r.item_id, round(r.score, 9), r.support))
    wanted = {}
    for profile, genres, known, features in profiles:
        if known:
            rows = []
            for i in films:
                high = [x for u, j, x in ratings if j == i and home[u] == place.index(features) and x >= HIGH_RATING]
                if high:
                    rows.append((-round(sum(high) / len(high) + (LIKED_BOOST if set(films[i]) & set(genres or []) else 0), 9), -len(high), i))
            wanted[profile] = [(i, -s, -n) for s, n, i in sorted(rows)[:7]]
    assert lists == wanted
