import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealerlake.operators.expand import CHUNK, expand_units
from dealerlake.plans import crm, deliveries, timesheets


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-5, max_value=3 * CHUNK,
                                               allow_nan=False).map(lambda x: round(x, 2))),
                min_size=1, max_size=8))
def test_expansion_keeps_sums_and_counts(spark, quantities):
    df = spark.createDataFrame([(i, q) for i, q in enumerate(quantities)], "k int, q double")
    out = expand_units(df, "q")
    for k, q in enumerate(quantities):
        rows = [r.q for r in out.where(F.col("k") == k).collect()]
        expected_rows = math.ceil(q) if q is not None and q > 1 else 1
        assert len(rows) == expected_rows
        if q is None:
            assert rows == [None]
        else:
            assert abs(sum(rows) - q) < 1e-6


def test_reported_plus_unrecorded_is_expected(spark, sf001):
    entries = timesheets._entries(spark, sf001)
    for r in timesheets.daily_averages(entries).collect():
        assert abs(r.daily_reported + r.daily_unrecorded - r.daily_expected) < 1e-9


def test_repartitioned_input_gives_the_same_reports(spark, sf001):
    events, clients = crm._events(spark, sf001), crm._clients(spark, sf001)
    shuffled = events.repartition(13, "client_id")
    a = crm.support_kpis_job(spark, sf001)
    b = crm.support_kpis(clients, shuffled, crm.SUPPORT_STAFF, datetime(2025, 1, 13),
                         datetime(2025, 1, 17))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sales = deliveries._sales(spark, sf001)
    c = deliveries.delivery_master(sales)
    d = deliveries.delivery_master(sales.repartition(5))
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0
