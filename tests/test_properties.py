"""Properties that must hold whatever the input or the partitioning."""

import csv

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from salesmart.operators import dimensions as dims
from salesmart.operators import facts
from salesmart.sources.tables import read_table

SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up field text for the tests: letters, spaces, tabs and quotes in any mix.
plain = st.text(alphabet="ab \"", max_size=6)
quoted = st.text(alphabet="ab\t\"", max_size=6).map(lambda s: '"' + s.replace('"', '""') + '"')
field = st.one_of(plain.filter(lambda s: not s.startswith('"')), quoted)
line = st.lists(field, min_size=1, max_size=6).map("\t".join)


@SLOW
@given(parts=st.integers(1, 23))
def test_line_totals_equal_order_totals(spark, sf, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        typed = facts.retype_lines(read_table(spark, sf, "order_lines"))
        orders = facts.sales_orders(typed)
        a = typed.agg(F.sum("Sales"), F.sum("Quantity"), F.count("ProductKey")).first()
        b = orders.agg(F.sum("TotalSales"), F.sum("OrderedQuantity"),
                       F.sum("OrderedProducts")).first()
        assert tuple(a) == tuple(b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_calendar_has_no_gaps(spark, sf):
    days = dims.date_spine(dims.calendar_bounds(read_table(spark, sf, "order_lines")))
    r = days.agg(F.min("Date"), F.max("Date"), F.count("Date"),
                 F.count_distinct("Date")).first()
    assert r[2] == r[3] == (r[1] - r[0]).days + 1
    assert (r[0].month, r[0].day, r[1].month, r[1].day) == (1, 1, 12, 31)


rect = st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(1, 3), st.integers(1, 3))
