"""Property: loading many run dates at once equals loading them one by one, and loading
twice equals loading once."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratelake.operators import history as hist
from ratelake.schemas import HISTORY
from tests.helpers import bag
from tests.test_history import BATCH_SCHEMA, replay

DAYS = [dt.date(2025, 1, d) for d in range(1, 5)] + [None]
RUNS = [dt.date(2025, 1, d) for d in range(1, 6)]
table_rows = st.lists(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(["USD", "EUR", None]), st.sampled_from(["A", "B"]), st.sampled_from([1.0, 2.5, None])),
    max_size=8,
)
batch_rows = st.lists(
    st.tuples(st.sampled_from(RUNS), st.sampled_from(DAYS), st.sampled_from(["USD", "EUR"]), st.sampled_from(["A", "B"]), st.sampled_from([0.5, 4.0])),
    max_size=10,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(table=table_rows, batches=batch_rows)
def test_many_day_load_equals_replay(spark, table, batches):
    t = spark.createDataFrame(table, HISTORY)
    b = spark.createDataFrame(batches, BATCH_SCHEMA)
    once = hist.load_batches(t, b)
    expected = bag(replay(table, batches))
    assert bag(once.collect()) == expected
    assert bag(hist.replay_in_order(t, b).collect()) == expected
    assert bag(hist.load_batches(once, b).collect()) == expected
