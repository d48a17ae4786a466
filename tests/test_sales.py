"""Retail sales queries: reference SQL, the export round trip and the model law."""

import csv

import pytest

from quarry.plans import sales as S
from tests.compare import assert_same

CASES = [
    (S.sales_describe, S.SALES_DESCRIBE_SQL),
    (S.sales_missing_counts, S.SALES_MISSING_COUNTS_SQL),
    (S.sales_frequency_tables, S.SALES_FREQUENCY_TABLES_SQL),
    (S.sales_weight_impute, S.SALES_WEIGHT_IMPUTE_SQL),
    (S.outlet_size_impute, S.OUTLET_SIZE_IMPUTE_SQL),
    (S.visibility_zero_replace, S.VISIBILITY_ZERO_REPLACE_SQL),
    (S.sales_label_merge, S.SALES_LABEL_MERGE_SQL),
    (S.sales_by_outlet_type, S.SALES_BY_OUTLET_TYPE_SQL),
    (S.sales_labeled_split, S.SALES_LABELED_SPLIT_SQL),
    (S.sales_features, S.SALES_FEATURES_SQL),
    (S.sales_by_item_class, S.SALES_BY_ITEM_CLASS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, query, sql):
    assert_same(query(spark, root), duck, sql)


def test_null_token_export_round_trip(spark, root):
    lines = [r.value for r in S.sales_null_token_export(spark, root).collect()]
    table = S._sales(spark, root).collect()
    assert len(lines) == len(table)
    text_cols = {f.name for f in S._sales(spark, root).schema.fields
                 if f.dataType.simpleString() == "string"}
    cols = S._sales(spark, root).columns

    def key(values):
        return tuple(values)

    parsed = []
    for line in lines:
        fields = next(csv.reader([line]))
        assert len(fields) == 12
        row = []
        for c, v in zip(cols, fields):
            if c in text_cols:
                row.append(v)
            else:
                row.append(None if v == "\\N" else float(v))
        parsed.append(key(row))
    expected = []
    for r in table:
        row = []
        for c in cols:
            v = r[c]
            if c in text_cols:
                row.append("" if v is None else v)
            else:
                row.append(None if v is None else float(v))
        expected.append(key(row))
    assert sorted(parsed, key=repr) == sorted(expected, key=repr)


def test_sales_model_law(spark):
    from tests.conftest import data_root
    run = S.run_sales_model(S._sales(spark, data_root("sf0.1")))
    m = run.training_metrics.first()
    assert m["r2"] >= 0.3
    preds = run.predictions.collect()
    unknown = S._sales(spark, data_root("sf0.1")).where("item_outlet_sales IS NULL").count()
    assert len(preds) == unknown
