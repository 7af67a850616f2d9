"""Check that streaming jobs match their batch SQL after each delivery, regardless of arrival order or failures."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from patloom.queries import reports_sql, streams_sql
from patloom.schemas import RAW_SCHEMAS
from patloom.sources.tables import stream_raw
from patloom.storage.versioned import VersionedTable
from patloom.streaming.feed import DailyChanges
from patloom.streaming.ownership import CompanyTotals, Relationships
from patloom.streaming.patents import LatestAbstracts, UnassignedPatents, YearCounts
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, rows, write_raw_file

JOBS = {
    YearCounts: reports_sql.PATENTS_BY_YEAR,
    LatestAbstracts: streams_sql.LATEST_ABSTRACTS,
    UnassignedPatents: streams_sql.UNASSIGNED_PATENTS,
    Relationships: streams_sql.TIMED_RELATIONSHIPS,
    CompanyTotals: streams_sql.COMPANY_TOTALS,
    DailyChanges: streams_sql.DAILY_CHANGES,
}

START = datetime(2024, 2, 20, tzinfo=UTC)


class LandingZone:
    """A streaming source directory where each delivery adds one file per table."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0

    def deliver(self, **tables):
        self.deliveries += 1
        for name in RAW_SCHEMAS:
            write_raw_file(
                self.folder / f"{name}.parquet" / f"{self.deliveries}.parquet",
                name,
                tables.get(name, []),
            )

    def catch_up(self, job):
        return job.catch_up(
            *(
                stream_raw(self.spark, self.folder, name, files_per_batch=1)
                for name in job.inputs
            )
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path / "data")


@pytest.mark.parametrize("job", JOBS)
def test_output_matches_batch_sql_after_each_delivery_and_replay(
    spark, tmp_path, inbox, as_if_large, monkeypatch, job
):
    tables = {
        name: random.Random(7).sample(table, len(table))
        for name, table in generate_edge_case_tables(seed=2).items()
    }
    batches = [
        {name: tables[name][start::4] for name in job.inputs} for start in range(4)
    ]
    original_compact = VersionedTable.compact

    def compact_and_fail(table):
        original_compact(table, min_updates=1)
        raise InterruptedError("stopped after storing a batch")

    def assert_stream_matches_batch():
        assert_matches_sql(
            inbox.catch_up(job(spark, tmp_path / "job")), JOBS[job], inbox.folder
        )

    inbox.deliver(**batches[0])
    assert_stream_matches_batch()

    inbox.deliver(**batches[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after storing"
    ):
        patch.setattr(VersionedTable, "compact", compact_and_fail)
        inbox.catch_up(job(spark, tmp_path / "job"))
    assert_stream_matches_batch()

    inbox.deliver(**batches[2])
    inbox.deliver(**{name: batches[3][name] + batches[0][name] for name in job.inputs})
    assert_stream_matches_batch()


def offset_from_start(**elapsed):
    return START + timedelta(**elapsed)


def test_unassigned_flag_is_set_after_timeout_and_cleared_by_late_data(
    spark, tmp_path, inbox
):
    def get_unassigned_ids():
        return [
            row[0]
            for row in rows(inbox.catch_up(UnassignedPatents(spark, tmp_path / "job")))
        ]

    def make_patent(row_id, patent_id, loaded_at):
        return row_id, patent_id, None, None, None, loaded_at

    def make_assignee(row_id, patent_id, loaded_at):
        return row_id, patent_id, "C1", None, None, None, loaded_at

    inbox.deliver(
        raw_patents=[
            make_patent(1, "A", START),
            make_patent(2, "B", START),
            make_patent(3, "C", offset_from_start(hours=720)),
        ]
    )
    assert get_unassigned_ids() == []
    inbox.deliver(
        raw_patents=[make_patent(4, None, offset_from_start(hours=720, microseconds=1))]
    )
    assert get_unassigned_ids() == ["A", "B"]
    inbox.deliver(
        raw_assignees=[
            make_assignee(1, "A", offset_from_start(hours=720)),
            make_assignee(2, "B", offset_from_start(hours=720, microseconds=1)),
        ]
    )
    assert get_unassigned_ids() == ["B"]


def test_late_row_can_move_latest_acquisition_time_earlier(spark, tmp_path, inbox):
    def make_assignee(row_id, patent_id, days):
        return row_id, patent_id, "C1", None, None, None, offset_from_start(days=days)

    inbox.deliver(raw_assignees=[make_assignee(1, "A", 2), make_assignee(2, "B", 5)])
    inbox.catch_up(CompanyTotals(spark, tmp_path / "job"))
    inbox.deliver(raw_assignees=[make_assignee(3, "B", 1), make_assignee(4, "A", 9)])
    totals_df = inbox.catch_up(CompanyTotals(spark, tmp_path / "job"))
    assert rows(totals_df) == [("C1", 2, datetime(2024, 2, 21), datetime(2024, 2, 22))]


def test_watermark_bounds_state_and_preserves_counts(spark, tmp_path, inbox):
    changes = [
        (
            day,
            "P1",
            "upsert",
            None,
            None,
            offset_from_start(days=day),
            offset_from_start(days=day),
        )
        for day in range(40)
    ]
    inbox.deliver(patent_updates=changes + changes)
    job = DailyChanges(spark, tmp_path / "job", horizon="3 days")
    query = job.start(stream_raw(spark, inbox.folder, "patent_updates"))
    query.awaitTermination()
    assert [row[1:] for row in rows(job.result())] == [(1, 0, 0)] * 40
    assert (
        max(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        <= 4
    )
