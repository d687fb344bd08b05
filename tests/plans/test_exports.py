import pyarrow.parquet as pq

from carequorum.plans.doctors import jobs as doctors
from carequorum.plans.medicines import jobs as medicines
from carequorum.plans.patients import jobs as patients
from carequorum.plans.quality import jobs as quality
from carequorum.sources.tables import STORED_TABLES
from tests.support import list_data_files, properties, to_sorted_rows, read_table_rows


def test_history_is_sorted_by_patient_id_across_files(spark, small_data, tmp_path):
    with properties(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        patients.patient_history_lines(spark, small_data, str(tmp_path / "out"))
    files = list_data_files(tmp_path)
    ids = [
        patient_id
        for file in files
        for patient_id in pq.read_table(file)["patient_id"].to_pylist()
    ]
    assert len(files) > 1
    assert ids == sorted(ids)


def test_histograms_are_stored_as_one_map_per_month_and_doctor(
    spark, awkward_data, tmp_path
):
    entries_df = doctors.doctor_month_histograms(
        spark, awkward_data, str(tmp_path / "flat")
    )
    expected = {}
    for row in entries_df.collect():
        expected.setdefault(row[:2], {})[row.diagnosis] = row.diagnosis_count
    flat = spark.read.parquet(str(tmp_path / "flat")).collect()
    assert sorted((row[:2], row.histogram) for row in flat) == sorted(expected.items())

    doctors.month_nested_histograms(spark, awkward_data, str(tmp_path / "nested"))
    nested = [
        ((row.year_month, doctor), histogram)
        for row in spark.read.parquet(str(tmp_path / "nested")).collect()
        for doctor, histogram in row.histograms.items()
    ]
    assert sorted(nested) == sorted(expected.items())


def test_detail_table_writes_null_years_to_default_partition(
    spark, awkward_data, tmp_path
):
    medicines.diagnosis_medicine_join(spark, awkward_data, str(tmp_path / "out"))
    partitions = {file.parent.name for file in list_data_files(tmp_path)}
    assert {"diag_year=2024", "diag_year=__HIVE_DEFAULT_PARTITION__"} < partitions


def test_audit_writes_deduplicated_tables(spark, awkward_data, tmp_path):
    quality.repeated_record_audit(spark, awkward_data, str(tmp_path))
    for name in STORED_TABLES:
        actual = to_sorted_rows(spark.read.parquet(str(tmp_path / name)))
        assert actual == list(dict.fromkeys(read_table_rows(awkward_data, name)))
