"""Publishing, and jobs that update what they published before, also after a stop."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termloom import Output, Settings
from termloom.plans.intake.jobs import current_bookings
from termloom.plans.timetables.history import cell_history, timetable_as_of
from termloom.sinks import output as output_module
from termloom.sources.tables import InputError
from termloom.streaming.jobs import stream_closed_day_alerts, stream_resource_totals
from tests.builders import booking, make_export, make_export_rows, pages
from tests.comparing import assert_matches_reference_query, collect_sorted_rows
from tests.stopping import Stop


def pairs(spark, *rows):
    fields = pa.struct({"key": pa.int32(), "value": pa.string()})
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, fields)))


def test_readers_see_the_old_output_until_the_new_one_is_complete(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with output.release() as first:
        first.write("a", pairs(spark, (1, "old")))
    with pytest.raises(Stop), output.release() as stopped:
        stopped.write("a", pairs(spark, (1, "half")))
        stopped.write("b", pairs(spark, (1, "half")))
        raise Stop
    assert collect_sorted_rows(output.read("a")) == [(1, "old")] and "b" not in output
    assert output.superseded() == []

    with output.release() as second:
        second.write("a", pairs(spark, (2, "new")))
    assert collect_sorted_rows(output.read("a")) == [(2, "new")]
    assert [path.split("/")[-2:] for path in output.superseded()] == [
        [first.name, "a"],
        [stopped.name, "a"],
        [stopped.name, "b"],
    ]


def test_a_second_writer_cannot_undo_the_first(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(OSError, match="another run"), output.release() as slow:
        slow.write("a", pairs(spark, (1, "slow")))
        with output.release() as fast:
            fast.write("a", pairs(spark, (1, "fast")))
    assert collect_sorted_rows(output.read("a")) == [(1, "fast")]


def read_raw_parquet(output: Output, name: str):
    return output.spark.read.parquet(*output.paths(name))


def list_parquet_files(output: Output, name: str) -> set[Path]:
    return {
        file
        for path in output.paths(name)
        for file in Path(path.removeprefix("file:")).glob("*.parquet")
    }


@pytest.fixture
def tiny_buckets(monkeypatch):
    """So many buckets that a few keys each get their own."""
    monkeypatch.setattr(output_module, "BUCKET_BYTES", 1)


@pytest.mark.parametrize("bucket_bytes", [500, 1 << 20])
def test_any_parquet_reader_sees_the_table_after_every_upsert_and_append(
    spark, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(output_module, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(output_module, "MOST_SMALL_PARTS", 2)
    output, expected, everything = Output(spark, str(tmp_path)), {}, []
    upserts = [
        {1: "ab", 2: "c"},
        {1: "", 2: ""},
        {1: "d", 3: "e/"},
        {1: "", 3: "fg"},
        {2: "", 4: "ijk"},
        {},
        {3: "l"},
    ]
    for groups in upserts:
        rows = [(key, value) for key, values in groups.items() for value in values]
        with output.release() as release:
            release.upsert(
                "a",
                pairs(spark, *rows),
                ["key"],
                pairs(spark, *groups.items()),
                folder_by=["value"],
            )
            release.append("log", pairs(spark, *rows))
        expected |= groups
        everything += rows
        table = [
            (key, value) for key in sorted(expected) for value in sorted(expected[key])
        ]
        assert (
            collect_sorted_rows(output.read("a"))
            == collect_sorted_rows(read_raw_parquet(output, "a"))
            == table
        )
    assert collect_sorted_rows(
        output.read("a", among=pairs(spark, (3, "")).select("key"))
    ) == [(3, "l")]
    assert len(output.paths("log")) <= 2 or bucket_bytes == 500

    # What an expiry job would remove is spoilt on purpose: a read fails if it opens one of these files.
    expired = [
        file
        for path in output.superseded()
        for file in Path(path.removeprefix("file:")).rglob("*.parquet")
    ]
    for file in expired:
        file.write_bytes(b"not Parquet")
    assert {
        *expired,
        *list_parquet_files(output, "a"),
        *list_parquet_files(output, "log"),
    } == set(tmp_path.rglob("*.parquet"))
    assert collect_sorted_rows(
        read_raw_parquet(output, "a")
    ) == table and collect_sorted_rows(read_raw_parquet(output, "log")) == sorted(
        everything
    )


def test_buckets_multiply_with_the_table_and_an_update_writes_only_those_of_its_keys(
    spark, tmp_path, monkeypatch
):
    def upsert(keys: range) -> set[str]:
        with output.release() as release:
            ids = spark.range(keys.start, keys.stop, keys.step)
            rows = ids.selectExpr("id", f"xxhash64(id, {release.number}) AS x")
            release.upsert("a", rows, ["id"])
        return set(output.paths("a"))

    monkeypatch.setattr(output_module, "BUCKET_BYTES", 20_000)
    output = Output(spark, str(tmp_path))
    small = upsert(range(1000))
    large = upsert(range(60_000))
    updated = upsert(range(0, 60_000, 20_000))
    assert len(small) == 1 and 25 < len(large) == len(updated) < 60
    assert (
        1 <= len(updated - large) <= 3
        and read_raw_parquet(output, "a").count() == 60_000
    )


def test_a_newer_export_replaces_its_list_and_an_older_one_does_not(
    spark, tables, tmp_path
):
    def deliver(export_id: int, list_name: str, *subjects: str) -> list[tuple]:
        rows = make_export_rows(
            *[booking(subject=subject) for subject in subjects], export_id=export_id
        )
        inputs = tables(
            bookings=rows if subjects else [],
            booking_exports=[make_export(export_id, list_name=list_name)],
        )
        return collect_sorted_rows(
            current_bookings(spark, inputs, str(tmp_path)), "subject", "export_id"
        )

    assert deliver(2, "day", "Art", "Bio") == [("Art", 2), ("Bio", 2)]
    assert deliver(3, "evening", "Bio", "Law") == [("Art", 2), ("Bio", 3), ("Law", 3)]
    assert deliver(1, "day", "Late") == [("Art", 2), ("Bio", 3), ("Law", 3)]
    assert deliver(3, "evening", "Bio", "Law") == [("Art", 2), ("Bio", 3), ("Law", 3)]
    # An empty export clears its list, and the copy in the other list is in force again.
    assert deliver(4, "evening") == [("Art", 2), ("Bio", 2)]


def test_a_replaced_export_also_takes_away_its_rows_under_other_schools(
    spark, tables, tmp_path
):
    def deliver(export_id: int, school_id: int) -> list[tuple]:
        rows = make_export_rows(booking(), export_id=export_id, school_id=school_id)
        inputs = tables(bookings=rows, booking_exports=[make_export(export_id, 1)])
        return collect_sorted_rows(
            current_bookings(spark, inputs, str(tmp_path)), "export_id", "school_id"
        )

    assert deliver(1, school_id=7) == [(1, 7)]
    assert deliver(2, school_id=8) == [(2, 8)]
    assert deliver(3, school_id=7) == [(3, 7)]


@pytest.mark.parametrize(
    "job", [current_bookings, stream_resource_totals, stream_closed_day_alerts]
)
def test_a_batch_leaves_the_buckets_of_other_schools_unread_and_unwritten(
    spark, tables, tmp_path, tiny_buckets, job
):
    def deliver(sunday: dict, exports: dict[int, int]) -> set[Path]:
        rows = [
            row
            for n, owner in exports.items()
            for row in make_export_rows(sunday, export_id=n, school_id=owner)
        ]
        inputs = tables(
            bookings=rows,
            booking_exports=[make_export(*entry) for entry in exports.items()],
        )
        job(
            spark,
            inputs,
            str(tmp_path),
            **({"deliveries": 1} if job.__name__.startswith("stream") else {}),
        )
        return {
            file
            for name in output
            for file in list_parquet_files(output, name)
            if "of_bucket=" in str(file)
        }

    output = Output(spark, str(tmp_path))
    stored = deliver(
        booking("2023-09-03"), {school_id: school_id for school_id in range(1, 9)}
    )
    elsewhere = {
        file
        for file in stored
        if not {1, 8} & set(pq.ParquetFile(file).read()["school_id"].to_pylist())
    }
    # These files are spoilt on purpose: the job fails if it opens one.
    for file in elsewhere:
        file.write_bytes(b"not Parquet")
    updated = deliver(booking("2023-09-10"), {9: 1, 10: 8})
    assert len(elsewhere) >= 6 and updated > elsewhere and updated - stored


def test_a_past_timetable_needs_the_bookings_only_for_exports_that_the_history_lacks(
    spark, tables, tmp_path
):
    def subject_as_of(
        export_id: int, n_listed: int, with_bookings: bool
    ) -> list[tuple]:
        rows = [
            row
            for n in range(n_listed)
            for row in make_export_rows(booking(subject=f"S{n}"), export_id=n)
        ]
        folder = tables(
            bookings=rows, booking_exports=[make_export(n) for n in range(n_listed)]
        )
        names = ["booking_exports", "schools", "calendar_pages"] + [
            "bookings"
        ] * with_bookings
        inputs = {name: f"{folder}/{name}.parquet" for name in names}
        settings = Settings(targets={"Gp": "[Subject]"})
        timetable = timetable_as_of(spark, inputs, str(tmp_path), settings, export_id)
        return collect_sorted_rows(timetable.filter("status = 'booking'"), "detail")

    assert subject_as_of(1, n_listed=2, with_bookings=True) == [("S1",)]
    assert subject_as_of(0, n_listed=3, with_bookings=False) == [("S0",)]
    assert subject_as_of(2, n_listed=3, with_bookings=True) == [("S2",)]


def test_a_stored_history_takes_in_an_older_export_that_arrives_late(
    spark, awkward, tables, tmp_path
):
    rows = pq.read_table(f"{awkward}/bookings.parquet").to_pylist()
    late = sorted({row["export_id"] for row in rows})[:-1:2]
    cell_history(
        spark,
        tables(bookings=[row for row in rows if row["export_id"] not in late]),
        str(tmp_path),
    )
    no_bookings = {
        name: f"{awkward}/{name}.parquet"
        for name in ("booking_exports", "schools", "calendar_pages")
    }
    with pytest.raises(InputError, match="bookings"):
        timetable_as_of(spark, no_bookings, str(tmp_path))
    assert_matches_reference_query(
        timetable_as_of(spark, awkward, str(tmp_path)), awkward, "timetable_as_of"
    )
    assert_matches_reference_query(
        read_raw_parquet(Output(spark, str(tmp_path)), "cell_history"),
        awkward,
        "cell_history",
    )


def test_a_late_export_alone_splits_the_version_that_it_falls_into(
    spark, tables, tmp_path
):
    def deliver(subjects: dict[int, str]) -> list[tuple]:
        rows = [
            row
            for n, subject in subjects.items()
            for row in make_export_rows(booking(subject=subject), export_id=n)
        ]
        history = cell_history(
            spark,
            tables(bookings=rows),
            str(tmp_path),
            Settings(targets={"Gp": "[Subject]"}),
        )
        return collect_sorted_rows(
            history,
            "version_no",
            "detail",
            "from_export_id",
            "to_export_id",
            "n_exports",
        )

    assert deliver({1: "Art", 3: "Art", 4: "Art"}) == [(1, "Art", 1, None, 3)]
    assert deliver({2: "Bio"}) == [
        (1, "Art", 1, 2, 1),
        (2, "Bio", 2, 3, 1),
        (3, "Art", 3, None, 2),
    ]
