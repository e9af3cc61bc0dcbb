"""Claims and payment reports against naive DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from tally.plans import claims, payments
from tests.conftest import assert_same_rows, duck

CASES = [
    (claims.run_weekly_claims_report, claims.WEEKLY_CLAIMS_REPORT_SQL),
    (claims.run_weekly_claims_report_by_office, claims.WEEKLY_CLAIMS_REPORT_BY_OFFICE_SQL),
    (claims.run_weekly_claim_type_pivot, claims.WEEKLY_CLAIM_TYPE_PIVOT_SQL),
    (claims.run_daily_record_type_counts, claims.DAILY_RECORD_TYPE_COUNTS_SQL),
    (claims.run_claim_week_calendar, claims.CLAIM_WEEK_CALENDAR_SQL),
    (claims.run_distinct_claim_records, claims.DISTINCT_CLAIM_RECORDS_SQL),
    (claims.run_pending_identity_issues_per_claim, claims.PENDING_IDENTITY_ISSUES_PER_CLAIM_SQL),
    (claims.run_active_extended_claims, claims.ACTIVE_EXTENDED_CLAIMS_SQL),
    (claims.run_daily_verification_report, claims.DAILY_VERIFICATION_REPORT_SQL),
    (claims.run_daily_verification_report_entity, claims.DAILY_VERIFICATION_REPORT_ENTITY_SQL),
    (claims.run_verification_share_by_office, claims.VERIFICATION_SHARE_BY_OFFICE_SQL),
    (payments.run_supplement_payment_report, payments.SUPPLEMENT_PAYMENT_REPORT_SQL),
    (payments.run_weekly_payment_change, payments.WEEKLY_PAYMENT_CHANGE_SQL),
    (payments.run_payments_by_program_week, payments.PAYMENTS_BY_PROGRAM_WEEK_SQL),
    (payments.run_external_week_matches, payments.EXTERNAL_WEEK_MATCHES_SQL),
    (payments.run_program_overlap_report, payments.PROGRAM_OVERLAP_REPORT_SQL),
    (payments.run_program_overlap_report_entity, payments.PROGRAM_OVERLAP_REPORT_ENTITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    con = duck(tables_dir)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert_same_rows(job(spark, tables_dir), want, cols)
