"""Tests for loading CSV deliveries. All file contents, including malformed ones, are synthetic."""

import pytest

from tallygrove.plans.ingest import deliveries
from tallygrove.plans.ingest.deliveries import load_delivery
from tallygrove.plans.warehouse.refresh import merge_delivery
from tallygrove.session import unless_set
from tallygrove.sources.schemas import SCHEMAS
from tallygrove.sources.tables import validate_input_schema, read_input
from tests.support import assert_same_rows, to_tuples

HEADER = ",".join(SCHEMAS["marriage_survey"].names[1:])


def write_delivery(delivery_dir, table, files):
    (delivery_dir / table).mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (delivery_dir / table / name).write_bytes("\r\n".join(lines).encode())
    return str(delivery_dir)


def write_marriage_delivery(delivery_dir, ages_by_file):
    """Write a marriage survey delivery whose respondents differ only in age."""
    files = {
        name: [HEADER, *(f"3,{age},1,0,2,12,3,3,0" for age in ages)]
        for name, ages in ages_by_file.items()
    }
    return write_delivery(delivery_dir, "marriage_survey", files)


def loaded(spark, warehouse_dir, table="marriage_survey"):
    return read_input(spark, f"{warehouse_dir}/raw", table).orderBy("line_no")


def test_delivered_statistics_are_renamed_numbered_and_translated(spark, tmp_path):
    header = "\ufeffyear,group,remark,category,divorce_rate,source"
    vital = [header, "2020,65+,x,age_group,NaN,s", "2019,30年以上,,d,0.5,s"]
    court = [
        "source,year,gender,age_group,motive,filing_rate",
        "s,2020,male,60+,不貞行為,0.1",
        ',2021,,all,"a,b",',
    ]
    write_delivery(tmp_path / "in", "vital_stats", {"v.csv": vital})
    load_summary = load_delivery(
        spark,
        write_delivery(tmp_path / "in", "court_stats", {"c.csv": court}),
        str(tmp_path),
    )
    assert_same_rows(load_summary, [("court_stats", 1, 2), ("vital_stats", 1, 2)])
    assert to_tuples(loaded(spark, tmp_path, "vital_stats")) == [
        (1, 2020, "age_group", "65+", "65+", None, "s"),
        (2, 2019, "d", "30年以上", "30+_years", 0.5, "s"),
    ]
    assert to_tuples(loaded(spark, tmp_path, "court_stats")) == [
        (1, 2020, "male", "60+", "不貞行為", "infidelity", 0.1, "s"),
        (2, 2021, None, "all", "a,b", "a,b", None, None),
    ]
    validate_input_schema(spark, str(tmp_path / "raw"), "vital_stats")
    with pytest.raises(
        ValueError, match="no column gender, age_group, motive, filing_rate$"
    ):
        load_delivery(
            spark,
            write_delivery(tmp_path / "wrong", "court_stats", {"v.csv": vital}),
            str(tmp_path),
        )


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_records_are_numbered_by_file_name_and_position_for_any_split_size(
    spark, tmp_path, split_bytes
):
    files = {
        "a 1.csv": range(3),
        "a+.csv": [],
        "b.csv": range(3, 400),
        "z.csv": [400],
        "z~.csv": range(401, 450),
    }
    with unless_set(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        load_delivery(
            spark, write_marriage_delivery(tmp_path / "in", files), str(tmp_path)
        )
    assert to_tuples(loaded(spark, tmp_path).select("line_no", "age")) == [
        (age + 1, age) for age in range(450)
    ]


def test_deliveries_merge_into_mart_idempotently(spark, tmp_path):
    for name, ages in (
        ("one", [21, 22, 23]),
        ("two", [24, 25, 25]),
        ("one", [21, 22, 23]),
    ):
        load_delivery(
            spark,
            write_marriage_delivery(tmp_path / name, {"a.csv": ages}),
            str(tmp_path),
        )
        mart = merge_delivery(spark, f"{tmp_path}/raw", f"{tmp_path}/mart")
    expected = {
        f"marriage_{line_no}": age
        for line_no, age in enumerate([21, 22, 23, 24, 25, 25], 1)
    }
    assert (
        dict(to_tuples(mart.select("infidelity_key", "age"))) == expected
        and loaded(spark, tmp_path).count() == 6
    )
    with pytest.raises(ValueError, match="was loaded with other records"):
        load_delivery(
            spark,
            write_marriage_delivery(tmp_path / "one", {"a.csv": [31, 32, 33]}),
            str(tmp_path),
        )


def test_rejects_malformed_delivery_and_recovers_interrupted_load(
    spark, tmp_path, monkeypatch
):
    def load(name, ages):
        load_delivery(
            spark,
            write_marriage_delivery(tmp_path / name, {"a.csv": ages}),
            str(tmp_path),
        )

    def raise_interrupted(*_):
        raise InterruptedError

    load("one", [21])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load("two", [22, "old"])
    assert loaded(spark, tmp_path).count() == 1
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "rename", raise_interrupted)
        load("two", [22, 23])
    load("three", [24])
    assert to_tuples(loaded(spark, tmp_path).select("line_no", "age")) == [
        (1, 21),
        (2, 22),
        (3, 23),
        (4, 24),
    ]
