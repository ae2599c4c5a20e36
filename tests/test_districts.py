"""Public records meet in the district of their address. All records are made up."""

import datetime as dt

from civitas.plans.districts import district_profile, records_without_district
from tests.helpers import rows_of_spark, write_tables

MONTH = dt.date(2025, 6, 1)
NORTH, SOUTH = "甲市北區大路1號", "甲市南區小街2號"


def test_records_meet_in_their_district(spark, tmp_path):
    districts = [{"district_code": code, "county_code": "A", "county_name": "甲市", "district_name": name, "population": size}
                 for code, name, size in (("A1", "北區", 10), ("A2", "南區", 20), ("A3", "東區", 30))]
    companies = [("1", NORTH, "Active ", 5, MONTH), ("2", NORTH, "active", None, MONTH), ("3", SOUTH, "active", 7, MONTH), ("4", NORTH, "closed", 9, MONTH),
                 ("5", "地址不詳", "active", 9, MONTH), ("6", NORTH, "active", 9, dt.date(2025, 5, 1)), (None, SOUTH, "active", 1, MONTH)]
    awards = [("1", 2024, 3.0), ("1", 2024, 4.0), ("1", 2023, 50.0), ("2", 2024, -1.0), ("2", 2024, None), ("2", 2024, float("nan")), ("5", 2024, 6.0), (None, 2024, 8.0), ("6", 2024, 9.0)]
    trades = [(1, NORTH, "1130101", 10.0), (1, NORTH, "1130101", 10.0), (2, NORTH, "113/12/31", 20.0), (3, NORTH, "1130601", None), (4, NORTH, "1120601", 99.0),
              (5, SOUTH, "1130601", float("nan")), (6, None, "1130601", 1.0), (7, SOUTH, "1130230", 1.0)]
    root = write_tables(
        spark, tmp_path, districts=districts,
        companies=[{"tax_id": t, "address": a, "status": s, "capital_ntd": c, "snapshot_month": m} for t, a, s, c, m in companies],
        procurement_awards=[{"award_id": n, "vendor_tax_id": t, "award_date": dt.date(y, 12, 31), "amount_ntd": a} for n, (t, y, a) in enumerate(awards)],
        property_trades=[{"trade_id": i, "address": a, "trade_date_roc": d, "price_per_ping": p} for i, a, d, p in trades])
    assert rows_of_spark(district_profile(spark, root)) == [("A1", 10, 2, 5, 7.0, 3, 15.0), ("A2", 20, 2, 8, 0.0, 1, None), ("A3", 30, 0, 0, 0.0, 0, None)]
    assert rows_of_spark(records_without_district(spark, root)) == [("award", 3), ("company", 1), ("trade", 1)]
