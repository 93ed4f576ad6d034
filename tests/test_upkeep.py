"""Case versions, clean charges and purges, on small invented tables and across failed runs."""

import datetime as dt
import os
import tempfile

import pytest
from frames import case, charge, court

from clearslate.plans import upkeep
from clearslate.sources import table_set
from clearslate.sources.court import Court
from clearslate.sources.schemas import COURT_CASES, NOT_FOUND


@pytest.fixture
def target():
    return tempfile.mkdtemp(prefix="upkeep-")


def test_versions_of_cases(spark, target):
    day = lambda n: dt.datetime(2022, 1, n)
    scraped = lambda row, when: (*row[:-1], when)
    records = court(spark, [scraped(case("same", fees=None), day(9)), scraped(case("paid", fees=0), day(9)), scraped(case("new"), day(9))], [])
    records._tables["previous_cases"] = spark.createDataFrame(
        [scraped(case(name, fees=fees), day(1)) for name, fees in (("same", None), ("paid", None), ("gone", 5), ("unseen", 5))], COURT_CASES)
    records._tables["not_found"] = spark.createDataFrame([("gone", "adams", day(5)), ("gone", "adams", day(4)), ("paid", "adams", day(4))], NOT_FOUND)
    found = {(row.docket_number, row.version): (row.fines_and_fees, row.valid_from, row.valid_to, row.is_current)
             for row in upkeep.case_version_history(records, target).collect()}
    assert found == {("same", 1): (None, day(1), None, True), ("paid", 1): (None, day(1), day(9), False), ("paid", 2): (0, day(9), None, True),
                     ("new", 1): (None, day(9), None, True), ("gone", 1): (5, day(1), day(4), False), ("unseen", 1): (5, day(1), None, True)}


def test_clean_charges_and_quarantine(spark, target):
    later = lambda row: (*row[:-1], dt.datetime(2022, 2, 1))
    day = dt.date(2020, 1, 1)
    rows = [charge(1, "A", grade=" m2\t"), later(charge(2, "A", statute=" 18  § 3921\n§§ A ")), later(charge(3, "A")), charge(4, "A", seq=2, grade=" "),
            charge(5, "lost"), charge(6, "A", disposition_date=dt.date(2019, 12, 31)), charge(7, "A", "berks"), charge(8, "A", disposition_date=day)]
    found = {row.charge_id: row for row in upkeep.clean_charge_load(court(spark, [case("A", filing=day)], rows), target).collect()}
    assert {key: (row.copies, row.grade, row.statute) for key, row in found.items()} == {
        3: (3, "M2", "18 § 3921 §§ A"), 4: (1, None, "18 § 3921 §§ A"), 8: (1, "M2", "18 § 3921 §§ A")}
    held = spark.read.parquet(f"{table_set.current_folder(spark, target)}/quarantined_charges.parquet").collect()
    assert {(row.charge_id, row.reason) for row in held} == {(5, "orphan"), (6, "early_disposition"), (7, "orphan")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_and_quarantined_charges_add_up(spark, data_dir, target, folder):
    records = Court.open(spark, os.path.join(data_dir, folder))
    copies = sum(row.copies for row in upkeep.clean_charge_load(records, target).collect())
    held = spark.read.parquet(f"{table_set.current_folder(spark, target)}/quarantined_charges.parquet").count()
    assert copies + held == records.charges.count()


def test_purge_leaves_nothing_and_keeps_the_rest(spark, data_dir, target):
    records = Court.open(spark, os.path.join(data_dir, "sf0.001"))
    purged = upkeep.removed_record_purge(records, target).collect()
    assert purged
    gone, folder = {row.docket_number for row in purged}, table_set.current_folder(spark, target)
    for name, column in upkeep.PURGED.items():
        before, after = records.table(name).collect(), table_set.read_from_set(spark, folder, name).collect()
        assert sorted(map(str, after)) == sorted(str(row) for row in before if row.docket_number not in gone)
        assert len(before) - len(after) == sum(row[column] for row in purged)
    assert upkeep.removed_record_purge(records, target).collect() == []


def test_purge_that_fails_halfway_changes_nothing_and_can_be_repeated(spark, data_dir, target, monkeypatch):
    records = Court.open(spark, os.path.join(data_dir, "sf0.001"))
    whole = table_set.write_set

    def stops(spark, tables, target):
        first = next(iter(tables))
        tables[first].write.parquet(f"{target}/write-000001/{first}.parquet")
        raise OSError("no space left")

    monkeypatch.setattr(table_set, "write_set", stops)
    with pytest.raises(OSError):
        upkeep.removed_record_purge(records, target)
    assert table_set.current_folder(spark, target) is None
    monkeypatch.setattr(table_set, "write_set", whole)
    assert upkeep.removed_record_purge(records, target).count() > 0
    assert table_set.current_folder(spark, target).endswith("write-000002")
