"""Reading raw export files and the table store."""

from pyspark.sql import functions as F


def test_replaced_table_can_still_be_read(spark, tmp_path):
    from tallyspark.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path / "versions"))
    first = store.replace("t", spark.range(3).toDF("n"))
    second = store.replace("t", first.selectExpr("n + 10 AS n"))
    store.append("t", spark.range(1).toDF("n"))
    assert first.count() == 3 and {r.n for r in second.collect()} == {10, 11, 12}
    assert {r.n for r in store.read("t").collect()} == {0, 10, 11, 12}
