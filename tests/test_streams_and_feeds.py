"""Restart-safe streams and the raw-line decoders, on small made-up inputs."""

from __future__ import annotations

import os
import tempfile

from recolab.sources.jsonlines import decode_json_lines, decode_with_literals
from recolab.sources.tables import flatten_reviews
from recolab.streaming.jobs import (
    current_ratings,
    drain,
    latest_snapshot,
    start_current_ratings,
    start_monthly_volume,
    start_rating_quarantine,
    start_review_ingest,
)

REVIEW_SCHEMA = (
    "user_id string, reviews array<struct<funny:string, posted:string, last_edited:string, item_id:string, "
    "helpful:string, recommend:boolean, review:string>>"
)


def _review_batch(spark, start: int):
    # made-up review records: a repeated record, an empty list and null fields included
    rows = [
        (f"u{start}", [(None, "Posted May 1, 2014.", "", "10", None, True, "fine")]),
        (f"u{start}", [(None, "Posted May 1, 2014.", "", "10", None, True, "fine")]),
        (f"u{start + 1}", []),
        (f"u{start + 2}", [(None, None, None, None, "1 of 2 people", None, None), ("", "", "", "11", "", False, "meh")]),
    ]
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_review_stream_restarts_without_loss_or_doubling(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))
    _review_batch(spark, 0).coalesce(1).write.parquet(os.path.join(src, "part=0"))
    schema = spark.read.parquet(os.path.join(src, "part=0")).schema
    drain(start_review_ingest(spark, os.path.join(src, "part=*"), schema, out, ckpt))
    _review_batch(spark, 10).coalesce(1).write.parquet(os.path.join(src, "part=1"))
    drain(start_review_ingest(spark, os.path.join(src, "part=*"), schema, out, ckpt))
    drain(start_review_ingest(spark, os.path.join(src, "part=*"), schema, out, ckpt))
    got = spark.read.parquet(out)
    want = flatten_reviews(_review_batch(spark, 0).unionByName(_review_batch(spark, 10)))
    assert got.count() == want.count() == 8
    assert got.exceptAll(want.select(got.columns)).count() == 0 and want.select(got.columns).exceptAll(got).count() == 0


def test_monthly_counts_keep_late_rows_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))
    first = spark.createDataFrame([("2017-05-02",), ("2017-05-20",), ("bad",)], "date string")
    late = spark.createDataFrame([("2013-01-09",), ("2017-05-01",)], "date string")
    first.write.parquet(os.path.join(src, "part=0"))
    schema = first.schema
    drain(start_monthly_volume(spark, os.path.join(src, "part=*"), schema, out, ckpt))
    late.write.parquet(os.path.join(src, "part=1"))
    drain(start_monthly_volume(spark, os.path.join(src, "part=*"), schema, out, ckpt))
    got = {str(r["month"]): r["reviews"] for r in latest_snapshot(spark, out).collect()}
    assert got == {"2017-05-01": 3, "2013-01-01": 1}


def test_current_ratings_last_across_stops_in_any_order(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "src")
    # made-up ratings: revised, repeated, late, tied, and some that are none
    parts = [
        [(1, 10, 4, 100), (1, 10, 4, 100), (1, 11, 3, 50), (2, 10, None, 70), (2, 11, 0, 70)],
        [(1, 10, 2, 300), (1, 11, 5, 20), (2, 10, 1, 60), (3, 10, 9, 10)],
        [(1, 10, 5, 200), (1, 10, 2, 300), (1, 11, 4, 50), (1, 10, None, 900)],
    ]
    schema = "user_id long, item_id long, rating int, rated_at long"
    whole = {(1, 10): (2, 300), (1, 11): (4, 50), (2, 10): (1, 60)}
    for name, order in (("a", [0, 1, 2]), ("b", [2, 1, 0])):
        out = os.path.join(root, name)
        for k in order:
            spark.createDataFrame(parts[k], schema).coalesce(1).write.parquet(os.path.join(src, name, f"part={k}"))
            glob = os.path.join(src, name, "part=*")
            drain(start_current_ratings(spark, glob, spark.createDataFrame([], schema).schema, f"{out}/changes", f"{out}/c1"))
            drain(start_rating_quarantine(spark, glob, spark.createDataFrame([], schema).schema, f"{out}/bad", f"{out}/c2"))
        found = {(r.user_id, r.item_id): (r.rating, r.rated_at) for r in current_ratings(spark.read.parquet(f"{out}/changes")).collect()}
        assert found == whole
        assert sorted(r.rated_at for r in spark.read.parquet(f"{out}/bad").collect()) == [10, 70, 70, 900]


def test_no_snapshot_before_the_first_batch(spark):
    assert latest_snapshot(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "none")).count() == 0


def test_feed_lines_decode_as_json_literal_or_reject(spark):
    # made-up feed lines: JSON, a Python literal, a blank line and a cut-short line
    lines = spark.createDataFrame(
        [(1, '{"bundle_id": "7", "items": [{"b": 1, "a": "x"}]}'), (2, "{'bundle_id': '8', 'ok': True, 'items': None}"),
         (3, "   "), (4, '{"bundle_id": "9", "items": ['), (5, '{"bundle_id": "1"}{"x": 2}'), (6, '{"bundle_id": "1"},{"x": 2}'), (7, '{"bundle_id": "1"} 5}')],
        "line_no long, line string",
    )
    schema = "bundle_id string, items string"
    first = {r["line_no"]: r["ok"] for r in decode_json_lines(lines, schema).collect()}
    assert first == {1: True} | dict.fromkeys([2, 4, 5, 6, 7], False)
    both = {r["line_no"]: (r["how"], r["record"]["bundle_id"] if r["record"] else None, r["record"]["items"] if r["record"] else None)
            for r in decode_with_literals(lines, schema).collect()}
    assert both == {1: ("json", "7", '[{"b":1,"a":"x"}]'), 2: ("literal", "8", None), } | dict.fromkeys([4, 5, 6, 7], ("reject", None, None))


def test_bundle_items_match_a_python_decoding(spark, sf001):
    import ast
    import json

    from recolab.plans.ingest import bundle_items
    from recolab.sources.tables import read_table

    want = []
    for r in read_table(spark, sf001, "bundle_lines").collect():
        line = r["line"]
        if not line.strip():
            continue
        try:
            rec = json.loads(line)
        except ValueError:
            try:
                rec = ast.literal_eval(line.strip())
            except (ValueError, SyntaxError):
                continue
        for pos, item in enumerate(rec.get("items") or []):
            want.append((r["line_no"], str(rec.get("bundle_id")), pos, item.get("item_id"), item.get("discounted_price")))
    got = [(r["line_no"], r["bundle_id"], r["position"], r["item_id"], r["discounted_price_text"]) for r in bundle_items(spark, sf001).collect()]
    assert sorted(got) == sorted(want) and len(got) > 0
