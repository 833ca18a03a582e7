"""'::'-separated Latin-1 files in the users and films layouts, with a bad and a blank line."""

from __future__ import annotations

import os
import tempfile

from recolab.sources.delimited import read_delimited


def _write(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part.dat"), "w", encoding="latin-1") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_films_layout_keeps_accents_and_pipes(spark):
    # made-up films
    path = _write(["1::Café Quarry, The (1931)::Comedy|Drama", "2::Señor \"X\" (1960)::Action", "", "x::Broken::Drama"])
    rows, rejects = read_delimited(spark, path, "items")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(1, "Café Quarry, The (1931)", "Comedy|Drama"), (2, 'Señor "X" (1960)', "Action")]
    assert rejects.count() == 1


def test_users_layout_types(spark):
    # made-up users
    path = _write(["7::F::25::4::02139", "8::M::1::20::K2J 0A1", "9::M::18"])
    rows, rejects = read_delimited(spark, path, "users")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(7, "F", 25, 4, "02139"), (8, "M", 1, 20, "K2J 0A1")]
    assert rejects.count() == 1
