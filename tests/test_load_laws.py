from golden import write_inputs
from wayfare.plans.load import cleanse_inputs, load_star_schema, plan_load, quarantined_rows
from wayfare.sources.raw_files import read_raw_file
from wayfare.sources.warehouse import Warehouse

# Made-up customers for the test; ids 1 and 6 repeat with other values.
CUSTOMERS = """customer_id,first_name,last_name,email,phone
1,Ana,Reis,ana@example.com,+351-555-0101
1,Ana,Reis,other@example.com,+351-555-0101
2,Bo,Lund,bo@example.com,0045-555-0102
5,Eli,Sato,eli@example.com,81-555-0105
6,Fay,Wu,BO@example.com,1-555-0106
x,Gus,Oe,gus@example.com,1-555-0107
"""


def _raw(spark, paths):
    return {t: read_raw_file(spark, paths[t], t, label="row") if t == "booking" else read_raw_file(spark, paths[t], t) for t in paths}


def _summary(df):
    return {r.table_name: r.asDict() for r in df.collect()}


def test_quarantine_reasons_and_cascade(spark, scratch):
    paths = write_inputs(scratch, customer=CUSTOMERS)
    wh = Warehouse.create(spark, f"{scratch}/wh")
    plan = plan_load(cleanse_inputs(_raw(spark, paths), wh))
    got = sorted(((r.table_name, r.row_id, r.line_no, tuple(r.reasons)) for r in quarantined_rows(plan).collect()), key=repr)
    assert got == sorted(
        [
            ("booking", 101, 0, ("foreign_key",)),
            ("booking", 104, 3, ("foreign_key",)),
            ("customer", None, None, ("not_null",)),
            ("customer", 1, None, ("unique",)),
            ("customer", 1, None, ("unique",)),
        ],
        key=repr,
    )


def test_resume_twice_appends_nothing_the_second_time(spark, scratch):
    paths = write_inputs(scratch, customer=CUSTOMERS)
    wh = Warehouse.create(spark, f"{scratch}/wh")
    first = _summary(load_star_schema(_raw(spark, paths), wh, f"{scratch}/q", resume=True))
    second = _summary(load_star_schema(_raw(spark, paths), wh, f"{scratch}/q", resume=True))
    for table in ("customer", "destination", "booking"):
        assert second[table]["rows_appended"] == 0
        assert second[table]["rows_already_loaded"] == first[table]["rows_appended"]
        assert second[table]["rows_quarantined"] == first[table]["rows_quarantined"]
    assert wh.read("booking").count() == first["booking"]["rows_appended"]
