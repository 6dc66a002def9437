"""The first run into files with exact names, and reports of every date in a folder.  All rows are made up."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from golden import BOOKING_CSV, EXPECTED_REPORT, write_inputs
from wayfare.plans.first_run import first_run


def files_below(folder):
    return sorted(os.path.relpath(os.path.join(at, name), folder) for at, _, names in os.walk(folder) for name in names if not name.endswith(".crc"))


@pytest.mark.parametrize("label", ["row", "", "anything"])
def test_first_run_writes_files_under_their_keys(spark, scratch, label):
    write_inputs(scratch, booking=BOOKING_CSV.replace("row", label, 1))
    report = first_run(spark, scratch, f"{scratch}/run", "2026-12-31").collect()
    assert [tuple(r) for r in report] == EXPECTED_REPORT
    names = ("booking", "customer", "destination")
    assert files_below(f"{scratch}/run/bucket") == [f"2026-12-31/{t}/{t}_2026-12-31_batch_1.csv" for t in names]
    with gzip.open(f"{scratch}/run/bucket/2026-12-31/destination/destination_2026-12-31_batch_1.csv", "rt", encoding="utf-8") as file:
        assert file.read().splitlines()[:2] == ["destination_id,destination,country,popular_season", "1,Paris,France,Spring"]


def test_first_run_without_a_file_writes_nothing(spark, scratch):
    os.remove(write_inputs(scratch)["booking"])
    with pytest.raises(AnalysisException):
        first_run(spark, scratch, f"{scratch}/run", "2026-12-31")
    assert not os.path.exists(f"{scratch}/run")
