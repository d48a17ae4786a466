"""HR, makerspace and order queries against their reference SQL, plus import properties."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import hr, makers, orders
from quarry.sources import database as D
from tests.compare import assert_same

CASES = [
    (hr.current_department, hr.CURRENT_DEPARTMENT_SQL),
    (hr.latest_assignment_dates, hr.LATEST_ASSIGNMENT_DATES_SQL),
    (hr.employee_constraint_violations, hr.EMPLOYEE_CONSTRAINT_VIOLATIONS_SQL),
    (hr.employee_incremental_import, hr.EMPLOYEE_INCREMENTAL_IMPORT_SQL),
    (hr.employee_parallel_import, hr.EMPLOYEE_PARALLEL_IMPORT_SQL),
    (hr.employee_cells, hr.EMPLOYEE_CELLS_SQL),
    (hr.department_headcount, hr.DEPARTMENT_HEADCOUNT_SQL),
    (makers.sites_per_region, makers.SITES_PER_REGION_SQL),
    (makers.postcode_region_lookup, makers.POSTCODE_REGION_LOOKUP_SQL),
    (makers.members_per_region, makers.MEMBERS_PER_REGION_SQL),
    (orders.orders_with_items, orders.ORDERS_WITH_ITEMS_SQL),
    (orders.orders_without_items, orders.ORDERS_WITHOUT_ITEMS_SQL),
    (orders.max_price_by_year, orders.MAX_PRICE_BY_YEAR_SQL),
    (orders.order_line_arrays, orders.ORDER_LINE_ARRAYS_SQL),
    (orders.user_event_maps, orders.USER_EVENT_MAPS_SQL),
    (orders.users_take_sample, orders.USERS_TAKE_SAMPLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, query, sql):
    assert_same(query(spark, root), duck, sql)


def test_incremental_rerun_appends_nothing(spark, root, tmp_path):
    target = str(tmp_path / "target")
    first, mark = hr.incremental_import_run(spark, root, 10500, target)
    assert mark == spark.read.parquet(target).agg(F.max("emp_no")).first()[0]
    again, mark2 = hr.incremental_import_run(spark, root, mark, target)
    assert again.count() == 0 and mark2 == mark
    assert spark.read.parquet(target).count() == first.count()


@pytest.mark.parametrize("readers", [1, 3, 7])
def test_parallel_import_independent_of_readers(spark, tmp_path, readers):
    rows = [(None, "a"), (1, "b"), (1, "b"), (5, "c"), (9, "d"), (10, "e")]
    df = spark.createDataFrame(rows, "k bigint, v string")
    out = D.import_table(spark, df, split_by="k", readers=readers,
                         target=str(tmp_path / f"t{readers}"))
    assert sorted(out.collect(), key=repr) == sorted(df.collect(), key=repr)
    filtered = D.import_table(spark, df, split_by="k", readers=readers, where=F.col("k") > 1)
    assert sorted(r.k for r in filtered.collect()) == [5, 9, 10]


def test_key_ranges_cover_everything():
    for lo, hi, n in [(1, 1, 3), (0, 10, 3), (-5, 5, 4), (3, 1000, 7)]:
        ranges = D.key_ranges(lo, hi, n)
        covered = [v for a, b in ranges for v in range(a, b)]
        assert covered == list(range(lo, hi + 1))
