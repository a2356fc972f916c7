"""Finding the snapshot version in force against a search through all versions."""

import random

from pyspark.sql import functions as F

from eddy.operators.enrich import version_in_force


def test_version_in_force(spark):
    chance = random.Random(6)
    for n in (0, 1, 2, 40):
        # Many versions close together, then long pauses.
        starts = sorted(chance.sample(range(1000), n // 2) + chance.sample(range(1000, 10 ** 9), n - n // 2))
        snapshots = spark.createDataFrame([(i, s, "x") for i, s in enumerate(starts)] * 2, "version long, us long, country string"
                                          ).withColumn("valid_from", F.timestamp_micros("us")).drop("us")
        times = [-5, 0, 10 ** 9 + 1, None] + [s + d for s in starts for d in (-1, 0, 1)]
        events = spark.createDataFrame(list(enumerate(times)), "seq long, us long").withColumn("t", F.timestamp_micros("us"))
        got = {r.seq: r.version for r in version_in_force(events, F.col("t"), snapshots).collect()}
        assert got == {i: max(k for k, s in enumerate(starts) if s <= t) for i, t in enumerate(times)
                       if t is not None and starts and t >= starts[0]}
