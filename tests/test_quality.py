"""Data-quality operators against brute-force Python on small built rows,
including odd rows: NULL keys, ties, copies and late arrivals."""

import math
import random
from datetime import datetime

from pyspark.sql import functions as F
from sigmawatch.operators.quantiles import exact_percentiles

T0 = datetime(2026, 2, 2)


def test_exact_percentiles_match_nearest_rank(spark):
    rnd = random.Random(3)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(rnd.randint(1, 400)):
            rows.append((g, rnd.choice([0, 5, 999, 1000, 1001, 123456, rnd.randint(0, 10 ** 7)])))
    rows.append(("single", 42))
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r.g, r.q): r.pct for r in exact_percentiles(df, ["g"], "v", [0.5, 0.9, 0.99]).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        for q in [0.5, 0.9, 0.99]:
            k = max(1, math.ceil(q * len(vals)))
            assert got[(g, q)] == vals[k - 1]
