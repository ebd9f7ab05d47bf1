from pyspark.sql import functions as F

from churnlens.llm import multiset_hash as mh
from tests.llm.rows import frame


def test_order_does_not_matter_and_changes_are_incremental(spark):
    lines = [f"Paragraph {i} says little." for i in range(60)]
    texts = {"whole": lines, "turned": lines[::-1], "first": lines[:40], "rest": lines[40:], "half": lines[:30] + [x + "!" for x in lines[30:]],
             "twice": lines + lines[:1], "other": [x.upper() for x in lines]}
    row = spark.createDataFrame([tuple("\n".join(t) for t in texts.values())], ", ".join(f"{k} string" for k in texts))
    fp = row.select(*[mh.fingerprint(F.col(k)).alias(k) for k in texts])
    near = lambda a, b: mh.likeness(F.col(a), F.col(b))
    got = fp.select(
        (F.col("whole") == F.col("turned")).alias("order"), (F.col("whole") == F.col("twice")).alias("twice"),
        (mh.combine(F.col("first"), F.col("rest")) == F.col("whole")).alias("insert"),
        (mh.combine(F.col("whole"), F.col("rest"), remove=True) == F.col("first")).alias("delete"),
        near("whole", "turned").alias("same"), near("whole", "half").alias("half"), near("whole", "other").alias("other")).first()
    assert got.order and got.insert and got.delete and not got.twice
    assert got.same == 1 and 0.3 < got.half < 0.7 and got.other < 0.3


def test_odd_texts(spark):
    found = {r.text: r.fp for r in frame(spark).select("text", mh.fingerprint(F.col("text")).alias("fp")).collect()}
    assert found[None] == found[""] == found[" \t\n "] == [0] * (1 + mh.HASHES * mh.LANE_BITS)
    distinct = {t.strip() for t in found if t and t.strip()}
    assert len({tuple(f) for f in found.values()}) == len(distinct) + 1
    assert frame(spark, []).select(mh.fingerprint(F.col("text"))).count() == 0
