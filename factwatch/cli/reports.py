"""Commands that run reports on user-specified tables and periods."""

from argparse import Namespace
from collections.abc import Callable
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from factwatch.cli.options import (
    CAMPAIGNS,
    COSTS,
    OUTPUT,
    PERIOD,
    READ_LOG,
    REGISTER,
    REQUESTS,
    REVIEWS,
    RUN_TIME,
    STAGED,
    Command,
    CommandGroup,
    Option,
    output_result,
    get_period,
    table_option,
)
from factwatch.functions.amounts import cast_decimals_to_double
from factwatch.functions.periods import parse_timestamp
from factwatch.models.level_shifts import level_shifts
from factwatch.operators import (
    baselines,
    consolidation,
    cost_checks,
    coverage,
    deliveries,
    diagnosis,
    drift,
    intraday,
    line_checks,
    log_audit,
    log_history,
    register_audit,
    requests,
    sketches,
)
from factwatch.sources.schemas import with_log_names
from factwatch.sources.tables import read_location

_TICKS = table_option("--ticks", "the intraday spend ticks")
_EXPORTS = table_option("--lines", "the export lines")


def _make_report_command(
    name: str,
    report_fn: Callable[..., DataFrame],
    *table_options: Option,
    dated: bool = False
) -> Command:
    """Build a command that calls a report with its input tables and, if `dated`, a period."""

    def action(spark: SparkSession, args: Namespace) -> None:
        period = [get_period(args)] if dated else []
        dfs = (
            read_location(spark, getattr(args, option.name)) for option in table_options
        )
        output_result(
            cast_decimals_to_double(report_fn(*map(with_log_names, dfs), *period)), args
        )

    action.__doc__ = getdoc(report_fn)
    return Command(name, action, *table_options, *(PERIOD if dated else ()), *OUTPUT)


def freshness(spark: SparkSession, args: Namespace) -> None:
    """Report how many days each registered table lags behind yesterday in local time."""
    costs = read_location(spark, args.costs)
    registry = read_location(spark, args.register)
    output_result(
        coverage.compute_freshness(costs, registry, parse_timestamp(args.run_time)),
        args,
    )


REPORTS = (
    _make_report_command(
        "gap_ranges", coverage.outage_ranges, COSTS, REGISTER, dated=True
    ),
    _make_report_command(
        "reload_priorities", coverage.outage_costs, COSTS, REGISTER, dated=True
    ),
    _make_report_command(
        "silent_platform_days", coverage.silent_platforms, COSTS, dated=True
    ),
    _make_report_command(
        "campaign_gap_records", coverage.campaign_gaps, COSTS, CAMPAIGNS, dated=True
    ),
    _make_report_command(
        "gap_aware_gate", coverage.table_verdicts, COSTS, REGISTER, dated=True
    ),
    Command("table_freshness", freshness, COSTS, REGISTER, RUN_TIME, *OUTPUT),
    _make_report_command("campaign_cost_qa", cost_checks.campaign_check, COSTS),
    _make_report_command("volume_metrics_qa", cost_checks.volume_check, COSTS),
    _make_report_command(
        "monthly_cost_rollup", cost_checks.monthly_check, COSTS, REGISTER
    ),
    _make_report_command("weekday_median_qa", baselines.weekday_median_check, COSTS),
    _make_report_command("last_good_baseline_qa", baselines.last_good_check, COSTS),
    _make_report_command(
        "clipped_cost_bands", baselines.clipped_bands, COSTS, dated=True
    ),
    _make_report_command("spend_level_shifts", level_shifts, COSTS),
    _make_report_command("alert_top_campaigns", diagnosis.top_campaigns, COSTS),
    _make_report_command("alert_cost_bridge", diagnosis.cost_bridge, COSTS),
    _make_report_command("echo_alerts", diagnosis.echoes, COSTS),
    _make_report_command("audit_line_sample", diagnosis.line_sample, COSTS),
    _make_report_command("threshold_sweep", diagnosis.sweep_limits, COSTS, REVIEWS),
    _make_report_command(
        "tick_reconciliation", intraday.reconcile_ticks, COSTS, _TICKS, dated=True
    ),
    _make_report_command("repeat_driven_alerts", deliveries.repeat_effects, COSTS),
    _make_report_command("cost_restatements", deliveries.restatements, COSTS),
    _make_report_command(
        "as_seen_replay", deliveries.replay_mornings, COSTS, dated=True
    ),
    _make_report_command(
        "load_delay_profile", deliveries.delay_profile, COSTS, dated=True
    ),
    _make_report_command("cost_text_check", line_checks.cost_text_report, COSTS),
    _make_report_command("unlisted_platform_spend", line_checks.unlisted_spend, COSTS),
    _make_report_command(
        "off_plan_spend", line_checks.unplanned_spend, COSTS, CAMPAIGNS
    ),
    _make_report_command("export_file_overlap", line_checks.file_overlaps, _EXPORTS),
    _make_report_command("column_null_surges", drift.null_surges, COSTS),
    _make_report_command("line_cost_drift", drift.cost_drift, COSTS),
    _make_report_command(
        "approx_active_campaigns", sketches.active_campaigns, COSTS, dated=True
    ),
    _make_report_command(
        "approx_line_cost_quantiles", sketches.line_cost_quantiles, COSTS
    ),
    _make_report_command("approx_ratio_thresholds", sketches.ratio_limits, COSTS),
    _make_report_command("approx_heavy_campaigns", sketches.heavy_campaigns, COSTS),
    _make_report_command(
        "consolidated_cost_qa", consolidation.consolidated_check, COSTS, REGISTER
    ),
    _make_report_command(
        "consolidated_alert_origins", consolidation.alert_origins, COSTS, REGISTER
    ),
    _make_report_command(
        "gap_downstream_impact",
        consolidation.downstream_gaps,
        COSTS,
        REGISTER,
        dated=True,
    ),
    _make_report_command(
        "register_audit", register_audit.register_problems, COSTS, REGISTER
    ),
    _make_report_command("alert_streaks", log_history.streaks, READ_LOG),
    _make_report_command("gap_healing", log_history.gap_outcomes, READ_LOG),
    _make_report_command("monthly_scorecard", log_history.scorecard, READ_LOG),
    _make_report_command(
        "platform_wide_incidents", log_history.platform_incidents, READ_LOG
    ),
    _make_report_command("log_consistency_audit", log_audit.contradictions, READ_LOG),
    _make_report_command("status_revisions", log_audit.revisions, READ_LOG, STAGED),
    _make_report_command(
        "log_fact_reconciliation",
        log_audit.reconcile_with_facts,
        READ_LOG,
        REGISTER,
        COSTS,
    ),
    _make_report_command(
        "unlogged_days", log_audit.unlogged, COSTS, REGISTER, READ_LOG, dated=True
    ),
    _make_report_command("run_parameters", requests.resolve_requests, REQUESTS),
    _make_report_command("backfill_plan", requests.reprocessing_ranges, REQUESTS),
)

COMMANDS = (CommandGroup("analyse", "Run a report on any tables and period.", REPORTS),)
