"""Hard negatives and the Hilbert curve against brute force, on made-up vectors."""

import math
import random
from itertools import pairwise, product

import numpy as np
from pyspark.sql import functions as F

from tillpoint.llm.hard_negatives import hard_negatives
from tillpoint.llm.hilbert import curve_keys

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for dimensions, bits in ((2, 1), (2, 4), (3, 3), (5, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        keys = curve_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        walk = [cells[k] for k in sorted(range(len(cells)), key=keys.__getitem__)]
        assert all(np.abs(a - b).sum() == 1 for a, b in pairwise(walk))


def expected(rows):
    known = {}
    for vec, values, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2])):
        if len(values) == 6 and all(x is not None and math.isfinite(x) for x in values):
            known.setdefault(vec, (label, [math.floor(256 * x) for x in values]))
    score = lambda a, b: sum(x * y for x, y in zip(known[a][1], known[b][1], strict=True))
    found = set()
    for anchor in (a for a in known if a % 10 == 0):
        ranked = sorted((-score(anchor, b), b) for b in known if b != anchor)
        same = [x for x in ranked if known[x[1]][0] == known[anchor][0]][:5]
        for s, positive in same:
            fit = [(n, b) for n, b in ranked if known[b][0] != known[anchor][0] and -30 * s <= -100 * n <= -90 * s]
            found |= {(anchor, positive, k, b, -s, -n) for k, (n, b) in enumerate(fit[:10], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for vec in range(-20, 500):
        near = [float(np.float32(round(x + rng.gauss(0, 0.3), 1))) for x in rng.choice(centres)]
        rows.append((vec, near, rng.choice((0, 0, 0, 1, 2))))
    rows += [(1000 + k, rows[30][1], k % 2) for k in range(60)]  # one vector, many times
    odd = [(None, rows[0][1], 1), (2000, None, 1), (2010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2020, [math.nan] * 6, 1)]
    odd += [(2030, [math.inf] * 6, 1), (2040, [1.0], 1), (2050, [], 1), (2060, rows[0][1], None), rows[5], (rows[50][0], rows[9][1], 3)]
    df = spark.createDataFrame([*rows, *odd], SCHEMA).withColumn("values", F.lit(1)).withColumn("id", F.lit(-7))
    assert (rows[50][0], 3) > (rows[50][0], rows[50][2])
    found = hard_negatives(df.repartition(5), F.col("id") % 10 == 0, batch_values=150, block_rows=16)
    rows_found = [tuple(r) for r in found.collect()]
    assert len(rows_found) == len(set(rows_found)) and set(rows_found) == expected([*rows, *odd])
    assert hard_negatives(df.limit(0), F.col("id") % 10 == 0).count() == 0
    assert hard_negatives(df, F.col("id") == 7777).count() == 0
