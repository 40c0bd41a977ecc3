"""Test upserts and streaming jobs against hand-computed results on small synthetic datasets."""

from datetime import date, datetime, timedelta

import pytest

from firmrisk.jobs.ingest import merge_firm_updates
from firmrisk.operators.frames import create_local_df
from firmrisk.plans.geography import load_region_lookup
from firmrisk.plans.segments import load_centres
from firmrisk.schema import MODELS
from firmrisk.sources.tables import stream_table
from firmrisk.streaming.decisions import CalibratedDecisions
from firmrisk.streaming.deliveries import RegionSegmentCounts, TrainingLineLoader
from firmrisk.streaming.filings import DailyAlertAudit, LatestAccounts, ProvinceRisk
from tests.support import DEFAULT_FIRM, assert_same_rows, make_firms, make_scores


def make_filing(update_id, company_id, day, delay_hours=0, **overrides):
    filed_at = datetime(2024, 3, day)
    timestamps = {
        "filed_at": filed_at,
        "received_at": filed_at + timedelta(hours=delay_hours),
    }
    return {
        "update_id": update_id,
        "company_id": company_id,
        **timestamps,
        **DEFAULT_FIRM,
        **overrides,
    }


FIRST_FILINGS = [
    make_filing(1, 1, day=1, province="Oldshire", distress=True),
    make_filing(2, 2, day=2, delay_hours=24, alert_index="EXCELLENT"),
]
# A duplicate, a province change with the same filing time, a stale filing and a new company.
LATER_FILINGS = [
    FIRST_FILINGS[0],
    make_filing(3, 1, day=1, province=None, alert_index="5"),
    make_filing(4, 2, day=1, delay_hours=25, distress=True),
    make_filing(5, 3, day=2, distress=True, financial_expenses=0.0),
]


@pytest.fixture
def table(spark, small_data_dir):
    """Build a DataFrame with a sample table's schema; omitted columns default to null."""

    def build(table_name, rows):
        schema = spark.read.parquet(f"{small_data_dir}/{table_name}.parquet").schema
        return create_local_df(
            spark, [list(map(row.get, schema.names)) for row in rows], schema
        )

    return build


@pytest.fixture
def deliver(spark, folder, table):
    """Run a job with one micro-batch per list of rows and return its final result."""

    def run(job, table_name, *batches):
        for rows in batches:
            table(table_name, rows).write.mode("append").parquet(
                (folder / f"{table_name}.parquet").path
            )
            job.catch_up(stream_table(spark, folder.path, table_name))
        return job.result()

    return run


def test_merging_duplicate_or_stale_batch_adds_no_files(spark, folder, table):
    def merge(rows):
        merged_df = merge_firm_updates(
            make_firms(spark, {}), table("firm_updates", rows), folder
        )
        return dict(merged_df.select("company_id", "update_id").collect()), {
            *(folder / "filings").names()
        }

    assert merge(FIRST_FILINGS)[0] == {1: 1, 2: 2}
    latest_update_ids, files = merge(LATER_FILINGS)
    assert latest_update_ids == {1: 3, 2: 2, 3: 5}
    assert merge(LATER_FILINGS) == merge(FIRST_FILINGS) == (latest_update_ids, files)


def test_keeps_latest_filing_per_company(folder, deliver):
    accounts_df = deliver(
        LatestAccounts(folder / "job"), "firm_updates", FIRST_FILINGS, LATER_FILINGS
    )
    expected = [(1, 3, None), (2, 2, "Northshire"), (3, 5, "Northshire")]
    assert_same_rows(
        accounts_df.select("company_id", "update_id", "province").collect(), expected
    )


def test_drops_province_with_no_remaining_companies(folder, deliver):
    rates_df = deliver(
        ProvinceRisk(folder / "job"), "firm_updates", FIRST_FILINGS, LATER_FILINGS
    )
    assert_same_rows(
        rates_df.collect(), [(None, 1, 0, 0.0, False), ("Northshire", 2, 1, 0.5, False)]
    )


def test_audit_deduplicates_updates_and_groups_by_filing_date(folder, deliver):
    audit_df = deliver(
        DailyAlertAudit(folder / "job"), "firm_updates", FIRST_FILINGS, LATER_FILINGS
    )
    expected = [(date(2024, 3, 1), 3, 1, 3, 0, 2), (date(2024, 3, 2), 2, 0, 1, 1, 0)]
    assert_same_rows(audit_df.collect(), expected)


def test_counts_lines_per_file_by_first_error_across_batches(folder, deliver):
    def make_line(file_name, company_id="1", sales="9", label="TRUE"):
        return {
            "file_name": file_name,
            "line": f"{company_id},,{sales}{',' * 12}{label}",
        }

    first_batch = [
        make_line("a"),
        make_line("a", label="0"),
        make_line("a", company_id="x", label="yes"),
    ]
    second_batch = [
        make_line("a"),
        make_line("b", sales="nan"),
        make_line("b", label="yes"),
        {"file_name": "b"},
    ]
    counts_df = deliver(
        TrainingLineLoader(folder / "job"), "firm_lines", first_batch, second_batch
    )
    assert_same_rows(
        counts_df.collect(), [("a", 4, 3, 2, 0, 1, 0, 0), ("b", 3, 0, 0, 1, 0, 1, 1)]
    )


def test_counts_new_firms_by_region_and_nearest_centre(spark, folder, table, deliver):
    origin = dict.fromkeys(
        ["operating_margin", "ocf_margin", "expense_ratio", "tax_ratio"], 0.0
    )
    centres = [
        {"segment": name, "net_margin": margin, **origin}
        for name, margin in [("A", 0.5), ("B", -0.5)]
    ]
    municipalities = [
        {
            "line_no": 1,
            "province": "Northshire",
            "region": "North",
            "macroarea": "Upland",
        }
    ]
    for name, rows in [
        ("segment_centres", centres),
        ("municipalities", municipalities),
        ("province_fixes", []),
    ]:
        (folder / f"{name}.parquet").write_parquet(table(name, rows))
    job = RegionSegmentCounts(
        folder / "job",
        load_centres(spark, folder.path),
        load_region_lookup(spark, folder.path),
    )
    first_batch = [
        DEFAULT_FIRM,
        DEFAULT_FIRM | {"net_income": 0.0},
        DEFAULT_FIRM | {"sales_revenue": 0.0},
    ]
    second_batch = [
        DEFAULT_FIRM,
        DEFAULT_FIRM | {"net_income": -1.0},
        DEFAULT_FIRM | {"province": None},
    ]
    expected = [("North", "A", 3, 0.75), ("North", "B", 1, 0.25), (None, "A", 1, 1.0)]
    assert_same_rows(
        deliver(job, "new_firms", first_batch, second_batch).collect(), expected
    )


def test_decision_requires_all_five_models_and_uses_latest_scores(
    spark, folder, deliver
):
    def make_events(company_id, score, day, models=MODELS):
        common_fields = {
            "company_id": company_id,
            "score": score,
            "scored_at": datetime(2024, 3, day),
        }
        return [{"model": model, **common_fields} for model in models]

    job = CalibratedDecisions(
        folder / "job", make_scores(spark, [0.2, 0.4, 0.4, 0.8], [0, 0, 1, 1])
    )
    first_batch = (
        make_events(1, 0.1, day=1)
        + make_events(2, 0.4, day=2)
        + make_events(3, 0.9, day=1, models=MODELS[1:])
    )
    second_batch = (
        make_events(1, 0.9, day=1)
        + make_events(2, 0.9, day=1)
        + make_events(3, None, day=2)
    )
    decisions_df = deliver(job, "score_events", first_batch, second_batch)
    assert_same_rows(decisions_df.collect(), [(1, 1.0, "TRUE"), (2, 0.5, "FALSE")])
