"""Streams fed in several files, with a restart between two runs, end equal to the batch plans."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from frames import case, charge
from pyspark.sql import Window
from pyspark.sql import functions as F

from clearslate.plans import facts, sealing_reports
from clearslate.sources.court import Court, read_table, table_path
from clearslate.sources.schemas import COURT_CASES, COURT_CHARGES
from clearslate.streaming import facts_stream, intake


def _split(spark, root, name, folder, parts):
    """Write table ``name`` as ``parts`` files in a scrambled order of scrape time."""
    df = read_table(spark, table_path(root, name), name)
    chunks = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns[:2]), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _split_by_arrival(spark, root, name, folder, parts):
    """Write table ``name`` as ``parts`` files in arrival order, each row arriving up to 50
    days after its scrape time, so files hold rows that are late relative to earlier files."""
    df = read_table(spark, table_path(root, name), name)
    lag = F.pmod(F.xxhash64("charge_id"), F.lit(50)).cast("int")
    arrived = df.withColumn("_arrival", F.date_add(F.to_date("updated_at"), lag))
    ranked = arrived.withColumn("_part", F.ntile(parts).over(Window.orderBy("_arrival", "charge_id")) - 1)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        ranked.where(F.col("_part") == i).drop("_part", "_arrival").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, source):
    """Hard-link the files of the given written parts into the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_sealing_stream_with_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    scratch = tempfile.mkdtemp(prefix="stream-")
    cases = _split(spark, root, "court_cases", os.path.join(scratch, "cases-parts"), 4)
    charges = _split(spark, root, "court_charges", os.path.join(scratch, "charges-parts"), 4)
    cases_src, charges_src = os.path.join(scratch, "cases"), os.path.join(scratch, "charges")
    work = os.path.join(scratch, "work")

    # First run sees charges before most of their cases.
    _feed(cases[:1], cases_src)
    _feed(charges[:3], charges_src)
    facts_stream.run_sealing_facts_stream(spark, cases_src, charges_src, work, buckets=8, with_levels=True,
                                          files_per_trigger=1)
    # Restart from the saved progress with the rest of the input.
    _feed(cases[1:], cases_src)
    _feed(charges[3:], charges_src)
    maintainer = facts_stream.run_sealing_facts_stream(spark, cases_src, charges_src, work, buckets=8,
                                                       with_levels=True, files_per_trigger=1)

    court = Court.open(spark, root)
    assert _rows(maintainer.read_facts(spark)) == _rows(facts.sealing_facts(court))
    assert _rows(maintainer.read_levels(spark)) == _rows(sealing_reports.seal_levels(court))


def test_expungement_stream_with_restart(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    scratch = tempfile.mkdtemp(prefix="xstream-")
    cases = _split(spark, root, "court_cases", os.path.join(scratch, "cases-parts"), 3)
    charges = _split(spark, root, "court_charges", os.path.join(scratch, "charges-parts"), 3)
    cases_src, charges_src = os.path.join(scratch, "cases"), os.path.join(scratch, "charges")
    work = os.path.join(scratch, "work")

    # Charges run ahead of their cases in the first run.
    _feed(cases[:1], cases_src)
    _feed(charges[:2], charges_src)
    facts_stream.run_expungement_facts_stream(spark, cases_src, charges_src, work, buckets=4, files_per_trigger=1)
    _feed(cases[1:], cases_src)
    _feed(charges[2:], charges_src)
    maintainer = facts_stream.run_expungement_facts_stream(spark, cases_src, charges_src, work, buckets=4,
                                                           files_per_trigger=1)

    court = Court.open(spark, root)
    assert _rows(maintainer.read_facts(spark)) == _rows(facts.expungement_facts(court))


def test_stream_drops_facts_of_a_reopened_case(spark):
    # Invented docket: closed in the first file, re-opened by a newer scrape in the second.
    import datetime as dt
    from frames import case, charge
    from clearslate.sources.schemas import COURT_CASES, COURT_CHARGES

    scratch = tempfile.mkdtemp(prefix="reopen-")
    cases_src, charges_src = os.path.join(scratch, "cases"), os.path.join(scratch, "charges")
    work = os.path.join(scratch, "work")
    closed = case("CP-01-CR-0000001-2010", status="Closed", filing=dt.date(2010, 1, 1))
    reopened = closed[:2] + ("Active",) + closed[3:-1] + (dt.datetime(2022, 2, 1),)
    parts = os.path.join(scratch, "parts")

    def write(rows, schema, name):
        path = os.path.join(parts, name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        return path

    _feed([write([charge(1, closed[0], disposition_date=dt.date(2011, 1, 1))], COURT_CHARGES, "charges-0")],
          charges_src)
    _feed([write([closed], COURT_CASES, "cases-0")], cases_src)
    first = facts_stream.run_sealing_facts_stream(spark, cases_src, charges_src, work, buckets=64)
    assert first.read_facts(spark).count() == 1
    _feed([write([reopened], COURT_CASES, "cases-1")], cases_src)
    second = facts_stream.run_sealing_facts_stream(spark, cases_src, charges_src, work, buckets=64)
    assert second.read_facts(spark).count() == 0


def test_charge_intake_with_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    scratch = tempfile.mkdtemp(prefix="intake-")
    parts = _split_by_arrival(spark, root, "court_charges", os.path.join(scratch, "parts"), 5)
    source, work = os.path.join(scratch, "charges"), os.path.join(scratch, "work")
    _feed(parts[:2], source)
    intake.run_charge_intake(spark, source, work, files_per_trigger=1)
    _feed(parts[2:], source)
    got = intake.run_charge_intake(spark, source, work, files_per_trigger=1)
    charges = read_table(spark, table_path(root, "court_charges"), "court_charges")
    want = charges.groupBy("county", F.to_date("updated_at").alias("day")).agg(F.count(F.lit(1)).alias("charges"))
    assert _rows(got.select("county", "day", "charges")) == _rows(want)


def test_moved_charges_and_dockets_leave_no_old_facts(spark):
    # Invented dockets: a newer scrape moves a charge to another docket and a docket to another county.
    import datetime as dt
    from frames import case, charge
    from clearslate.sources.schemas import COURT_CASES, COURT_CHARGES

    scratch = tempfile.mkdtemp(prefix="moved-")
    cases_src, charges_src = os.path.join(scratch, "cases"), os.path.join(scratch, "charges")

    def write(rows, schema, name):
        path = os.path.join(scratch, "parts", name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        return path

    def changed(row, schema, **values):
        return tuple(values.get(name, old) for name, old in zip(schema.fieldNames(), row, strict=True))

    later = dt.datetime(2022, 3, 1)
    cases = [case(f"CP-01-CR-000000{i}-2010", status="Closed", filing=dt.date(2010, 1, 1)) for i in range(3)]
    cases = [changed(row, COURT_CASES, last_name=f"Name{i}") for i, row in enumerate(cases)]
    charges = [charge(i, row[0], disposition_date=dt.date(2011, 1, 1)) for i, row in enumerate(cases)]
    moved_case = changed(cases[1], COURT_CASES, county="elsewhere", updated_at=later)
    moved_charges = [changed(charges[0], COURT_CHARGES, docket_number=cases[2][0], updated_at=later),
                     changed(charges[1], COURT_CHARGES, county="elsewhere", updated_at=later)]
    _feed([write(cases, COURT_CASES, "cases-0")], cases_src)
    _feed([write(charges, COURT_CHARGES, "charges-0")], charges_src)
    for run in (facts_stream.run_sealing_facts_stream, facts_stream.run_expungement_facts_stream):
        assert run(spark, cases_src, charges_src, os.path.join(scratch, run.__name__)).read_facts(spark).count() == 3
    _feed([write([moved_case], COURT_CASES, "cases-1")], cases_src)
    _feed([write(moved_charges, COURT_CHARGES, "charges-1")], charges_src)
    newest = Court.from_frames(spark, {
        "court_cases": spark.createDataFrame([cases[0], moved_case, cases[2]], COURT_CASES),
        "court_charges": spark.createDataFrame([*moved_charges, charges[2]], COURT_CHARGES)})
    for run, plan in ((facts_stream.run_sealing_facts_stream, facts.sealing_facts),
                      (facts_stream.run_expungement_facts_stream, facts.expungement_facts)):
        table = run(spark, cases_src, charges_src, os.path.join(scratch, run.__name__)).read_facts(spark)
        assert _rows(table) == _rows(plan(newest))


def test_late_charges_count_on_their_own_day(spark):
    # Invented charges, some scraped 200 days before others that arrive first.
    import datetime as dt
    from frames import case, charge
    from clearslate.sources.schemas import COURT_CHARGES

    scratch = tempfile.mkdtemp(prefix="late-")
    source, work = os.path.join(scratch, "charges"), os.path.join(scratch, "work")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for run, day in enumerate((dt.datetime(2022, 3, 1, 1), dt.datetime(2021, 8, 13, 23), dt.datetime(2022, 3, 1, 23))):
            rows = [(*charge(10 * run + i, "CP-01-CR-0000001-2010")[:-1], day) for i in range(2)]
            path = os.path.join(scratch, "parts", str(run))
            spark.createDataFrame(rows, COURT_CHARGES).coalesce(1).write.parquet(path)
            _feed([path], source)
            counts = intake.run_charge_intake(spark, source, work)
        assert {row.day: row.charges for row in counts.collect()} == {dt.date(2022, 3, 1): 4, dt.date(2021, 8, 13): 2}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("stream", [facts_stream.sealing_facts_stream, facts_stream.expungement_facts_stream])
def test_versions_less_than_a_millisecond_apart(spark, stream):
    scratch = tempfile.mkdtemp(prefix="versions-")
    day, filing = dt.datetime(2022, 1, 1), dt.date(2010, 1, 1)
    closed, reopened = case("A", filing=filing), case("A", status="Active", filing=filing)
    charges = spark.createDataFrame([charge(1, "A")], COURT_CHARGES)
    charges.coalesce(1).write.parquet(f"{scratch}/charges")
    # The case was opened again 300 microseconds after it was closed, but that row arrives first.
    for name, row, when in (("later", reopened, 900), ("earlier", closed, 600)):
        version = (*row[:-1], day + dt.timedelta(microseconds=when))
        spark.createDataFrame([version], COURT_CASES).coalesce(1).write.parquet(f"{scratch}/{name}")
        _feed([f"{scratch}/{name}"], f"{scratch}/cases")
        found = stream(spark, f"{scratch}/cases", f"{scratch}/charges", f"{scratch}/facts").collect()
    assert found == []


def test_files_without_a_declared_column_are_refused(spark):
    scratch = tempfile.mkdtemp(prefix="columns-")
    spark.createDataFrame([case("A")], COURT_CASES).drop("status").write.parquet(f"{scratch}/cases")
    spark.createDataFrame([charge(1, "A")], COURT_CHARGES).write.parquet(f"{scratch}/charges")
    with pytest.raises(ValueError, match="status is missing"):
        facts_stream.sealing_facts_stream(spark, f"{scratch}/cases", f"{scratch}/charges", f"{scratch}/facts")


def test_streamed_rows_are_stored_without_a_cached_copy(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda *_: pytest.fail("rows of a batch are cached"))
    work = tempfile.mkdtemp(prefix="uncached-")
    stream = [table_path(root, "court_cases"), table_path(root, "court_charges"), work]
    assert _rows(facts_stream.sealing_facts_stream(spark, *stream)) == _rows(facts.sealing_facts(Court.open(spark, root)))
    stored = spark.read.schema(COURT_CHARGES).parquet(f"{work}/input/court_charges/batch_id=0")
    assert _rows(stored) == _rows(read_table(spark, table_path(root, "court_charges"), "court_charges"))


def test_only_rows_with_several_versions_are_sorted(spark):
    rows = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (2, 3, 0), (2, 3, 1), (None, 1, 0), (None, 2, 0)], "id int, updated_at int, batch_id int")
    assert _rows(facts_stream._latest(rows, "id")) == Counter([(1, 1, 0), (2, 3, 1), (None, 2, 0)])
    single = facts_stream._latest(rows.where("batch_id = 0 and updated_at = 1"), "id")
    assert "Window" not in single._jdf.queryExecution().optimizedPlan().toString()
    assert single.count() == 3


def test_a_batch_is_dealt_by_the_size_of_the_stored_input(spark, data_dir, monkeypatch):
    root, work = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="dealt-")
    monkeypatch.setattr(facts_stream, "PARTITION_BYTES", 2_000)
    before, seen = spark.conf.get("spark.sql.shuffle.partitions"), []

    def plan(court):
        seen.append(int(court.spark.conf.get("spark.sql.shuffle.partitions")))
        return facts.sealing_facts(court)

    kind = facts_stream.FactKind("sealing_facts", plan, facts_stream.SEALING.columns)
    facts_stream.run_facts_stream(spark, kind, table_path(root, "court_cases"), table_path(root, "court_charges"), work)
    stored = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(f"{work}/input")
                 for name in names if name.endswith(".parquet"))
    assert seen[0] >= stored / 2_000 > int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    # The rows of a bucket lie together, however many partitions there were.
    buckets = [names for folder, _, names in os.walk(f"{work}/facts") if facts_stream.BUCKET in folder]
    assert {sum(name.endswith(".parquet") for name in names) for names in buckets} == {1}
