from wayfare.schema import STORED_SCHEMAS
from wayfare.sources.warehouse import Warehouse


def test_tables_are_declared_once_over_the_warehouse(spark, scratch):
    wh = Warehouse.create(spark, f"{scratch}/wh")
    wh.create_tables("travel_test")
    wh.create_tables("travel_test")  # declaring again is a no-op
    rows = [(1, "Ana", "Reis", "ana@example.com", "555")]  # made-up customer
    wh.append(spark.createDataFrame(rows, STORED_SCHEMAS["customer"]), "customer")
    spark.sql("REFRESH TABLE travel_test.customer")
    assert spark.table("travel_test.customer").collect() == wh.read("customer").collect()
    assert spark.table("travel_test.booking").schema == STORED_SCHEMAS["booking"]
