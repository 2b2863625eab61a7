"""Laws that hold for any wide time table, checked on generated ones.

The tables are made up for the test: random ticks, NULL, NaN and fractional
cells, and a stray column that follows no pattern.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeseq.operators import events as ev
from routeseq.operators import sequences as sq
from routeseq.operators import wide

COLUMNS = ["L0_S0_D1", "L0_S0_D3", "L0_S2_D5", "L1_S15_D7", "L2_S22_D9", "L3_S30_D11", "L3_S31_D13", "L1_S24_Dref"]

cell = st.one_of(
    st.none(),
    st.integers(min_value=-50, max_value=400).map(float),
    st.just(math.nan),
    st.floats(min_value=0, max_value=400, allow_nan=False).filter(lambda x: x != int(x)),
)
tables = st.lists(st.tuples(*[cell for _ in COLUMNS]), min_size=1, max_size=25)


def frame(spark, rows, parts: int = 1):
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    schema = "Id bigint, " + ", ".join(f"{c} double" for c in COLUMNS)
    return spark.createDataFrame(data, schema).repartition(parts)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables, group=st.integers(min_value=1, max_value=8), parts=st.integers(min_value=1, max_value=4))
def test_wide_laws(spark, rows, group, parts):
    df = frame(spark, rows, parts)
    keys = wide.route_keys(df)
    melted = wide.melt_events(df)
    events = melted.count()
    assert keys.agg(F.sum("n_events")).first()[0] == events == wide.wide_event_total(df).first().events
    assert sorted(map(tuple, wide.merge_route_keys(df, group).collect())) == sorted(map(tuple, keys.collect()))
    assert sorted(map(tuple, wide.route_keys(frame(spark, rows, 1)).collect())) == sorted(map(tuple, keys.collect()))

    ranked = ev.rank_bounded(melted)
    per_unit = ranked.groupBy("Id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("hi"),
                                         F.countDistinct("rank").alias("d"))
    assert per_unit.where("n != hi OR n != d").count() == 0

    enriched = ev.enrich(ranked, 6)
    spans = wide.tick_span(df).where("first_tick IS NOT NULL")
    gaps = enriched.groupBy("Id").agg(F.sum("dt_min").alias("g"))
    assert spans.join(gaps, "Id").where("abs(g - span_min) > 1e-9").count() == 0

    packed = sq.pack_sequences(enriched, 3, 6)
    assert packed.where("aggregate(mask, 0, (a, x) -> a + x) != length").count() == 0
    assert packed.count() == keys.where("n_events > 0").count()
