"""The multiset comparison used by the database round trip (no database involved)."""

from decimal import Decimal

from ledgerloom.sources.jdbc import same_rows

SCHEMA = "k string, v decimal(38,2)"


def test_same_rows_is_a_multiset_comparison(spark):
    a = spark.createDataFrame([("x", Decimal("1.50")), ("x", Decimal("1.50")), (None, None)], SCHEMA)
    same = spark.createDataFrame([(None, None), ("x", Decimal("1.50")), ("x", Decimal("1.50"))], SCHEMA)
    fewer = spark.createDataFrame([("x", Decimal("1.50")), (None, None)], SCHEMA)
    rescaled = spark.createDataFrame([("x", 1.5), ("x", 1.5), (None, None)], "k string, v double")
    assert same_rows(a, same)
    assert not same_rows(a, fewer)
    assert same_rows(a, rescaled)
