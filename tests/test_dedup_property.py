"""keep_one against a plain-Python winner per key on random rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from busflow.operators.dedup import keep_one, keep_one_aggregate, rank_nulls_first

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 3))),
    min_size=1, max_size=30,
)


def _expected(rows, pick):
    best = {}
    for seq, (key, t) in enumerate(rows):
        rank = (t is not None, -1 if t is None else t, seq)
        if key not in best or (rank < best[key][0] if pick == "min" else rank > best[key][0]):
            best[key] = (rank, (key, t, seq))
    return sorted((v for _, v in best.values()), key=repr)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, pick=st.sampled_from(["min", "max"]), parts=st.integers(1, 5))
def test_keep_one_matches_python(spark, rows, pick, parts):
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k string, t int, seq long")
    df = df.repartition(parts)
    rank = rank_nulls_first("t") + [F.col("seq")]
    expected = _expected(rows, pick)
    for impl in (keep_one, keep_one_aggregate):
        got = sorted((tuple(r) for r in impl(df, ["k"], rank, pick).collect()), key=repr)
        assert got == expected
