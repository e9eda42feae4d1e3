"""Ingest of raw CSV files from a landing folder."""

from tallyspark.plans import ingest
from tallyspark.schemas import RAW_FIELDS


def test_ingest_files(spark, tmp_path):
    # Made-up lines: a header, a row, an empty line, a short row and a row without a final line feed.
    cells = dict.fromkeys(RAW_FIELDS, "x") | {"order_id": "o", "sales": "10", "quantity": "2", "profit": "5"}
    row = lambda i: ",".join((cells | {"row_id": i}).values())
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.csv").write_bytes(f"header\r\n{row('1')}\r\n\nshort,row\n{row('2')}".encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "header.csv").write_bytes(b"header\n")
    got = ingest.ingest_files(spark, str(tmp_path)).collect()
    assert sorted((r.file_name, r.line_no, r.Row_ID, r.Sales, r.Quantity, r.Profit) for r in got) == [
        ("day/a.csv", 2, "1", 10.0, 2, 5.0), ("day/a.csv", 5, "2", 10.0, 2, 5.0)]
