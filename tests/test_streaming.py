"""Streams over a small made-up feed: bars equal the batch bars after a stop and a restart."""

import datetime as dt

D = dt.datetime


def test_vendor_closes_upsert_keeps_the_latest_reply(spark, tmp_path):
    from tidemark.sources.tables import VENDOR_REPLIES_SCHEMA
    from tidemark.streaming import vendor as svendor

    day = dt.date(2024, 1, 2)
    # Made-up replies: AAA is corrected by a later reply, BBB's later reply has no usable close,
    # CCC fails first and then succeeds, DDD only ever answers with an empty array.
    first = [(1, "AAA", day, D(2024, 1, 3, 1), 200, '[{"close": 10.0}]'),
             (2, "BBB", day, D(2024, 1, 3, 1), 200, '[{"close": 20.0}]'),
             (3, "CCC", day, D(2024, 1, 3, 1), 500, None),
             (4, "DDD", day, D(2024, 1, 3, 1), 200, "[]")]
    second = [(5, "AAA", day, D(2024, 1, 4, 1), 200, '[{"close": "10.5"}]'),
              (6, "BBB", day, D(2024, 1, 4, 1), 200, '[{"close": null}]'),
              (7, "CCC", day, D(2024, 1, 4, 1), 200, '[{"close": 30}]')]
    source = tmp_path / "replies"
    for i, part in enumerate([first, second]):
        spark.createDataFrame(part, VENDOR_REPLIES_SCHEMA).coalesce(1).write.parquet(str(source / f"f{i}"))
    sessions = spark.createDataFrame([(day,)], "date date")
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")
    svendor.start_vendor_closes(spark, f"{source}/*", log, checkpoint, sessions).awaitTermination()
    closes, quarantine = svendor.current_closes(spark, log)
    assert sorted((r["ticker"], r["close"]) for r in closes.collect()) == [("AAA", 10.5), ("CCC", 30.0)]
    assert [(r["ticker"], r["reply_id"]) for r in quarantine.collect()] == [("BBB", 6)]
