"""The staging views return what the staging functions do, and follow loads."""

import pytest

from shopline.operators import staging
from shopline.operators.staging_views import VIEWS, publish_staging_views
from shopline.plans.pipeline import new_warehouse, publish_staging


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_equal_the_functions(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    views = publish_staging_views(spark, f"staging_{folder.replace('.', '_')}", {t: f"parquet.`{path}/{t}.parquet`" for t in staging.KEY_OF})
    for name, (raw, _) in VIEWS.items():
        expected, found = getattr(staging, name)(spark.read.parquet(f"{path}/{raw}.parquet")), spark.table(views[name])
        assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in expected.schema]
        assert found.exceptAll(expected).count() == 0 and found.count() == expected.count()


def test_views_show_rows_loaded_later(spark, data_dir):
    raw = {t: spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in staging.KEY_OF}
    wh = new_warehouse(spark, "test")
    wh.replace_all({("raw", t): df for t, df in raw.items()})
    publish_staging(wh)
    before = wh.table("staging", "stg_orders").count()
    new = raw["orders_raw"].limit(1).selectExpr("'O-new' AS order_id", *(c for c in raw["orders_raw"].columns if c != "order_id"))
    wh.append(new, "raw", "orders_raw")
    assert wh.table("staging", "stg_orders").count() == before + 1
    wh.replace(raw["orders_raw"].limit(0), "raw", "orders_raw")
    assert wh.table("staging", "stg_orders").count() == 0
