"""Plan shapes: filters and column pruning reach the scan, no Python evaluation, no Cartesian products."""

from __future__ import annotations

import pytest

from tally.plans import claims, payments, prices, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_report_pushes_cutoff_and_prunes(spark, sf001):
    from tally.sources.tables import read_table

    plan = _plan(claims.weekly_claims_report(read_table(spark, sf001, "claim_records")))
    assert "GreaterThanOrEqual(create_dt,2020-03-01T00:00)" in plan
    assert "In(record_sub_type_cd" in plan
    assert "ReadSchema: struct<record_id:bigint,create_dt:timestamp_ntz,record_sub_type_cd:string>" in plan


def test_supplement_report_pushes_filters(spark, sf001):
    from tally.sources.tables import read_table

    plan = _plan(payments.supplement_payment_report(read_table(spark, sf001, "benefit_payments")))
    for pushed in ("EqualTo(source_cd,STATE)", "EqualTo(status_cd,PROC)", "EqualTo(fac_am,600)", "GreaterThanOrEqual(rqst_wk_dt,2020-03-29)"):
        assert pushed in plan
    assert "ReadSchema: struct<payment_id:bigint,claimant_id:bigint,rqst_wk_dt:date,auth_am:decimal(18,2)" in plan


def test_ordinals_share_one_shuffle(spark, sf001):
    from tally.sources.tables import read_table

    plan = _plan(prices.bar_ordinals(read_table(spark, sf001, "price_bars")))
    assert plan.count("Exchange hashpartitioning") <= 1


class _conf:
    """Temporarily change session settings inside a test."""

    def __init__(self, spark, **settings):
        self.spark, self.settings, self.saved = spark, settings, {}

    def __enter__(self):
        for k, v in self.settings.items():
            key = k.replace("__", ".")
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, v)

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)


def test_salted_join_shuffles_sales_once(spark, sf001):
    from tally.sources.tables import read_table

    with _conf(spark, spark__sql__autoBroadcastJoinThreshold="-1", spark__sql__adaptive__enabled="false"):
        df = sales.salted_sales_join(read_table(spark, sf001, "product_sales"), read_table(spark, sf001, "products"))
        plan = _plan(df)
    assert "SortMergeJoin [product_id" in plan and "salt" in plan.split("SortMergeJoin", 1)[1].split("\n", 1)[0]
    assert plan.count("Exchange hashpartitioning") == 2  # one per join side, none for copy removal


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, odd_dir):
    from tally.sources.tables import read_table

    def snapshot():
        recs = read_table(spark, odd_dir, "claim_records")
        pays = read_table(spark, odd_dir, "benefit_payments")
        return (
            sorted(claims.weekly_claims_report(recs).collect()),
            sorted(payments.supplement_payment_report(pays).collect()),
            sorted(prices.close_trend_fit(read_table(spark, odd_dir, "price_bars")).select("ticker", "n", "slope").collect()),
        )

    base = snapshot()
    with _conf(spark, spark__sql__shuffle__partitions="3", spark__sql__session__timeZone="America/New_York"):
        other = snapshot()
    with _conf(spark, spark__sql__shuffle__partitions="17", spark__sql__session__timeZone="Asia/Kolkata"):
        third = snapshot()
    assert base[:2] == other[:2] == third[:2]
    for a, b in zip(base[2], other[2]):
        assert a["ticker"] == b["ticker"] and a["n"] == b["n"]
        assert (a["slope"] is None and b["slope"] is None) or abs(a["slope"] - b["slope"]) <= 1e-9 * max(1.0, abs(a["slope"]))


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: claims.run_weekly_claims_report_by_office(s, d),
        lambda s, d: claims.run_daily_record_type_counts(s, d),
        lambda s, d: payments.run_payments_by_program_week(s, d),
        lambda s, d: sales.run_salted_sales_join(s, d),
        lambda s, d: sales.run_hot_products(s, d),
    ],
)
def test_aggregates_stay_hash_based(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    assert "SortAggregate" not in plan
