"""Catalog CSV, stage listing, producer JSON files and the KPI snapshot."""

from __future__ import annotations

import gzip
import os

from minutely.plans import dashboard as d
from minutely.plans import loading as L
from minutely.sources import catalog
from tests.conftest import assert_same_rows, data_dir


def test_sales_json_export_counts_lines(spark, duck):
    assert_same_rows(L.sales_json_export_job(spark, data_dir("sf0.01")).collect(),
                     duck("sf0.01", L.SALES_JSON_EXPORT_SQL))


def test_catalog_csv_is_read_in_file_order(spark, tmp_path):
    # Rows made up for the test: commas, quotes, line breaks, padding, non-ASCII, empty fields.
    text = ('product_name,category,price,brand\n'
            '"Lamp, large",Home,30.0,x\n'
            '"Pen ""fine""",Office,1.1,\n'
            '"Two\nlines",,2.675,y\n'
            '  Padded  ,Café,,z\n')
    folder = tmp_path / "catalog"
    folder.mkdir()
    (folder / "products.csv").write_text(text, encoding="utf-8")
    rows = catalog.load_catalog(spark, str(folder)).orderBy("product_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Lamp, large", "Home", 30.0), (2, 'Pen "fine"', "Office", 1.1),
        (3, "Two\nlines", None, 2.675), (4, "  Padded  ", "Café", None)]


def test_kpi_snapshot_serves_all_views(spark, duck):
    snap = {r.kpi: r.row_count for r in d.kpi_dashboard_snapshot_job(spark, data_dir("odd")).collect()}
    assert set(snap) == set(d.KPI_VIEWS)
    assert_same_rows(spark.sql("SELECT * FROM spr").collect(), duck("odd", d.SALES_BY_REGION_SQL))
    assert_same_rows(spark.sql("SELECT * FROM top_products_per_region").collect(),
                     duck("odd", d.TOP_PRODUCTS_PER_REGION_SQL))
    assert_same_rows(spark.sql("SELECT * FROM spm").collect(), duck("odd", d.SALES_PER_MINUTE_SQL))
    assert_same_rows(spark.sql("SELECT * FROM average_value").collect(), duck("odd", d.AVERAGE_ORDER_VALUE_SQL))
    assert snap["tot_units"] == snap["tot_orders"] == snap["average_value"] == 1
