"""The sales-service data source fetches one array per date, in parallel, and fails loudly."""

import datetime as dt
import json
import os

import pytest

from starmart.sources.fetch import fetch_sales, request_url

# Made-up service answers, one JSON file per date, addressed with file:// URLs.
DAYS = {
    "2025-01-01": [{"sale_id": 1, "order_id": 1, "date_id": 20250101, "product_id": 1, "customer_id": None,
                    "store_id": 1, "quantity": 2, "unit_price": 10.05, "discount": 0.1, "total_amount": 18.09,
                    "payment_method": "PayPal", "device_type": "Mobile"}],
    "2025-01-02": [],
    "2025-01-03": [{"sale_id": 2, "order_id": 2, "date_id": 20250103, "product_id": 3, "customer_id": 7,
                    "store_id": 2, "quantity": 1, "unit_price": 99.99, "discount": 0.0, "total_amount": 99.99,
                    "payment_method": "CreditCard", "device_type": "Desktop"},
                   {"sale_id": 3, "order_id": 2, "date_id": 20250103, "product_id": 4, "customer_id": 7,
                    "store_id": 2, "quantity": 1, "unit_price": 5.00, "discount": 0.0, "total_amount": 5.00,
                    "payment_method": "CreditCard", "device_type": "Desktop"}],
}


def serve(folder):
    for iso, rows in DAYS.items():
        with open(os.path.join(folder, f"sales_{iso}.json"), "w") as f:
            f.write(json.dumps(rows))
    return "file://" + folder + "/sales_{iso}.json"


def test_request_url_fills_every_placeholder():
    url = request_url("https://host/sales?date={date}&d={iso}&y={year}&m={month}&dd={day}", dt.date(2025, 1, 4))
    assert url == "https://host/sales?date=20250104&d=2025-01-04&y=2025&m=01&dd=04"


def test_fetch_returns_every_record_of_the_range(spark, scratch):
    url = serve(scratch)
    rows = fetch_sales(spark, url, "2025-01-01", "2025-01-03", partitions=2).collect()
    assert sorted((r["date_key"], r["sale_id"]) for r in rows) == [(20250101, 1), (20250103, 2), (20250103, 3)]
    first = [r for r in rows if r["sale_id"] == 1][0]
    assert str(first["unit_price"]) == "10.05" and first["customer_id"] is None


def test_a_failed_request_raises(spark, scratch):
    url = serve(scratch)
    with pytest.raises(Exception):
        fetch_sales(spark, url, "2025-01-01", "2025-01-05").collect()


def test_a_long_answer_comes_in_pieces_of_whole_records(spark, scratch):
    from starmart.sources.fetch import PIECE_BYTES, SalesServiceReader

    # Made-up answer of several pieces, with text that looks like the end of a record.
    rows = [{"sale_id": i, "payment_method": "é]},{" * 20} for i in range(30_000)]
    with open(os.path.join(scratch, "sales_2025-01-01.json"), "w", encoding="utf-8") as f:
        json.dump(rows, f, ensure_ascii=False)
    reader = SalesServiceReader({"url": "file://" + scratch + "/sales_{iso}.json", "start": "2025-01-01", "end": "2025-01-01"})
    pieces = [b.column("payload")[0].as_py() for b in reader.read(reader.partitions()[0])]
    assert len(pieces) > 2 and max(map(len, pieces)) < 2 * PIECE_BYTES
    assert [r for p in pieces for r in json.loads(p)] == rows


def test_an_array_is_split_wherever_its_parts_end():
    from starmart.sources.fetch import split_array

    text = ' [ {"a": "]"} , 12 , -3.5e2,null ,[1, 2],"x,\\"" ] \n'
    for size in range(1, len(text) + 1):
        parts = [text[i : i + size] for i in range(0, len(text), size)]
        assert [x for p in split_array(parts) for x in json.loads(p)] == json.loads(text)
    assert list(split_array(["[", "]"])) == ["[]"]
    for wrong in ("", "{}", "[1", "[1,]", "[1 2]", "[1]]", "[,1]", "[1] x", "<html>"):
        with pytest.raises(ValueError):
            list(split_array(list(wrong)))
