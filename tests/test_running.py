"""Bucketed ordered scans against plain Python, with tiny buckets so carries cross buckets."""

import random

from shelfline.operators.running import dense_ids, lag_value, running


def test_running_and_lag(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["h", "h", "h", "k", None]), o, rng.choice([None, rng.randint(0, 50)])) for o in range(200)]
    df = spark.createDataFrame(rows, "key STRING, o BIGINT, v BIGINT")
    for how in ("max", "min", "last"):
        for inclusive in (False, True):
            got = {r.o: r.out for r in running(df, ["key"], "o", "v", "out", how=how, inclusive=inclusive, width=3).collect()}
            for key, o, _ in rows:
                prior = [v for k, oo, v in rows if k == key and (oo < o or (inclusive and oo == o)) and v is not None]
                if how == "last":
                    expected = prior[-1] if prior else None
                else:
                    expected = (max if how == "max" else min)(prior) if prior else None
                assert got[o] == expected, (how, inclusive, o)
    got = {r.o: (r.prev, r.prev_exists) for r in lag_value(df, ["key"], "o", "v", "prev", width=4).collect()}
    for key, o, _ in rows:
        prior = [v for k, oo, v in rows if k == key and oo < o]
        assert got[o] == ((prior[-1], True) if prior else (None, False))


def test_dense_ids(spark):
    orders = random.Random(3).sample(range(10_000), 300)
    df = spark.createDataFrame([(o, o % 3) for o in orders], "o BIGINT, g INT")
    got = {r.o: r.rank for r in dense_ids(df, "o", "rank", base=100, width=16).collect()}
    assert [got[o] for o in sorted(orders)] == list(range(101, 401))
    per = {r.o: r.rank for r in dense_ids(df, "o", "rank", width=16, partition_by=["g"]).collect()}
    for g in range(3):
        mine = sorted(o for o in orders if o % 3 == g)
        assert [per[o] for o in mine] == list(range(1, len(mine) + 1))
