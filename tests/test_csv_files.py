"""Raw CSV files: declared schema bound by position, permissive parsing, and the cleaning audit on them."""

import datetime as dt

from orderlake.operators import cleaning, reports
from orderlake.sources.csv_files import read_raw_csv

# A made-up raw file for the test: a wrong-looking header (bound by position anyway),
# quoted empties, an unparsable time, a fractional quantity, a short row and an extra field.
TEXT = """id,customer,name,town,group,product,price,qty,disc,pay,status,time
E01,C1,Ana,Oslo,Toys,Kite,10.00,2,0.10,card,COMPLETED,2025-01-31 23:59:59
E02,C1,"",Oslo,Toys,Ball,18.00,1,0.0,card,COMPLETED,2025-02-01 00:00:00
E03,C1,Ana,,Toys,Drum,8.54,1,0.25,cash,COMPLETED,2025-02-01 00:00:00
E06,C2,Bo,Lima,Home & Garden,Hose,20.00,1,0.0,,COMPLETED,not-a-time
E12,C3,Cy,Oslo,Toys,Kite,10.00,2.0,0.0,card,COMPLETED,2025-04-06 12:00:00
E13,C3,"Vey, Cy",Oslo,Toys,Kite,10.00,1
E14,C3,Cy,Oslo,Toys,Kite,10.00,1,0.0,card,PENDING,2025-04-06 12:00:00,extra
,C3,Cy,Oslo,Toys,Kite,10.00,1,0.0,card,COMPLETED,2025-04-07 12:00:00
"""


def test_raw_csv_is_read_by_position_and_permissively(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text(TEXT, encoding="utf-8")
    raw = read_raw_csv(spark, str(path))
    rows = {r["order_id"]: r for r in raw.collect()}
    assert len(raw.columns) == 12 and raw.count() == 8
    assert rows["E01"]["order_timestamp"] == dt.datetime(2025, 1, 31, 23, 59, 59)
    assert rows["E02"]["customer_name"] is None and rows["E03"]["city"] is None
    assert rows["E06"]["order_timestamp"] is None and rows["E06"]["payment_method"] is None
    assert rows["E12"]["quantity"] is None
    assert rows["E13"]["customer_name"] == "Vey, Cy" and rows["E13"]["discount_percent"] is None
    assert rows["E14"]["order_status"] == "PENDING"
    audit = cleaning.cleaning_audit(raw).first()
    assert (audit["raw_rows"], audit["valid_rows"], audit["dropped_rows"]) == (8, 6, 2)
    summary = {r["category"]: r["total_net_revenue"] for r in reports.category_summary(cleaning.clean_transactions(raw)).collect()}
    assert summary == {"Toys": 42.4, "Home & Garden": 20.0}
