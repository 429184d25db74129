import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensio.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_sorting_all(rows):
    """Every anchor compared with every row."""
    rows = [(i, [math.floor(256 * np.float32(x)) for x in v], label) for i, v, label in rows if v is not None and label is not None]
    out = set()
    for anchor, vector, label in rows:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [x for x in scored if x[2] != label and -80 * s <= -100 * x[0] <= -100 * s][:5]
            out |= {(anchor, positive, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(fit)}
    return out


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_equals_sorting_all_rows(spark, spread):
    r = random.Random(8)
    middles = [[r.gauss(0, 1) for _ in range(5)] for _ in range(4)]
    rows = [(i, [m + r.gauss(0, spread) for m in middles[i % 4]], r.randrange(3)) for i in range(700)]
    # copies of one vector, so that many scores tie, and vectors without direction
    rows += [(i, rows[5][1], i % 3) for i in range(700, 1000)] + [(i, [0.0] * 5, 1) for i in range(1000, 1010)]
    rows += [(1010, None, 1), (1015, rows[0][1], None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    df = df.withColumns({"pick": F.col("vec_id") % 5 == 0, "id": F.lit("x"), "anchor": F.lit("x"), "x": F.lit("x")})
    got = [tuple(row) for row in hard_negatives(df, "pick").collect()]
    assert len(got) == len(set(got)) and set(got) == by_sorting_all(rows)


def test_tables_without_pairs(spark):
    for rows in ([], [(1, [1.0], 0), (2, [1.0], 1)], [(5, [1.0], 0), (2, [1.0], 1)], [(5, [math.nan], 0), (10, None, 1)]):
        df = spark.createDataFrame(rows, SCHEMA).withColumn("pick", F.col("vec_id") % 5 == 0)
        assert hard_negatives(df, "pick").count() == 0
