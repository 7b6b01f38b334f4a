"""Each SQL-expressible job equals its reference SQL run by DuckDB on the same raw tables."""

from __future__ import annotations

import pytest
from compare import assert_matches

from freightlens.operators import (
    cleaning,
)
from freightlens.plans import jobs


TIED_IDS_SQL = """
SELECT shipment_id FROM (
  SELECT shipment_id, loaded_at, min(loaded_at) OVER (PARTITION BY shipment_id) AS first_loaded,
    count(DISTINCT (order_id, quantity, shipping_cost, fuel_cost, order_date, ship_date, actual_delivery_date,
                    expected_delivery_date, carrier, transport_mode, weather_severity, route_congestion_score,
                    shipment_status, inventory_level, stockout_flag))
      OVER (PARTITION BY shipment_id, loaded_at) AS variants
  FROM shipments)
WHERE loaded_at = first_loaded AND variants > 1"""


def test_clean_shipments_on_odd_rows(spark, odd_dir):
    """Ids whose first load holds differing records may keep either record; all other ids
    must match exactly, and the tied ids must still appear once each."""
    from compare import duckdb_rows
    tied = sorted({r[0] for r in duckdb_rows(odd_dir, TIED_IDS_SQL)[1]})
    got = jobs.clean_shipments(spark, odd_dir)
    others = got.where(~got.shipment_id.isin(tied))
    sql = "SELECT * FROM (" + cleaning.CLEAN_SHIPMENTS_SQL + ") WHERE shipment_id NOT IN (" + \
        (", ".join(f"'{t}'" for t in tied) or "NULL") + ")"
    if not tied:
        sql = cleaning.CLEAN_SHIPMENTS_SQL
    assert_matches(others, odd_dir, sql)
    ids = [r.shipment_id for r in got.where(got.shipment_id.isin(tied)).collect()]
    assert len(ids) == len(set(ids))


@pytest.fixture(scope="module")
def odd_untied_dir(odd_dir, tmp_path_factory) -> str:
    """The odd table set without the shipment ids whose first load holds differing
    records, so every downstream result is fixed; NULL ids and repeated rows stay."""
    import duckdb
    from compare import FEEDS, duckdb_rows
    tied = sorted({r[0] for r in duckdb_rows(odd_dir, TIED_IDS_SQL)[1]})
    out = tmp_path_factory.mktemp("odd_untied")
    con = duckdb.connect()
    for name in FEEDS:
        where = ""
        if name == "shipments" and tied:
            where = "WHERE shipment_id IS NULL OR shipment_id NOT IN (" + ", ".join(f"'{t}'" for t in tied) + ")"
        con.execute(f"COPY (SELECT * FROM read_parquet('{odd_dir}/{name}.parquet') {where}) "
                    f"TO '{out}/{name}.parquet' (FORMAT PARQUET)")
    return str(out)
