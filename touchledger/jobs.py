"""Job registry. Each job takes a SparkSession and its inputs, defaults all other arguments, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from touchledger.attribution import (
    identity,
    ledger,
    markov,
    robots,
    rules,
    shapley,
    sweeps,
)
from touchledger.estimates import sampling, sketches
from touchledger.journeys import funnel, paths, roles, timing, users
from touchledger.learning import (
    channel_odds,
    half_lives,
    holdouts,
    incrementality,
    media_mix,
    scoring,
    segments,
)
from touchledger.plans import (
    build,
    erasure,
    export,
    feeds,
    load,
    refresh,
    restate,
    workflows,
)
from touchledger.quality import audits, freshness, profile, schema_tests
from touchledger.reports import campaigns, channels, costs, maturity, months, trends
from touchledger.streaming import credit, feed, traffic

_JOBS = (
    load.load_raw_events_csv,
    load.load_conversions_csv,
    load.load_ad_spend_csv,
    load.load_all_csv_files,
    build.stg_raw_events,
    build.stg_conversions,
    build.stg_ad_spend,
    build.int_user_touchpoints,
    build.mart_attributed_revenue,
    build.mart_roas_by_channel,
    build.build_all_models,
    build.csv_to_roas_report,
    workflows.run_warehouse_steps,
    workflows.keep_catalog_current,
    erasure.erase_deleted_users,
    export.export_dashboard_files,
    feeds.append_event_feed,
    feeds.merge_conversion_changes,
    feeds.merge_spend_restatements,
    refresh.incremental_roas_refresh,
    restate.backfill_report_dates,
    restate.report_restatement_diff,
    schema_tests.run_schema_tests,
    schema_tests.failing_test_values,
    freshness.check_source_freshness,
    audits.staging_drop_audit,
    audits.revenue_reconciliation,
    audits.spend_match_audit,
    audits.campaign_name_repairs,
    profile.profile_model_columns,
    ledger.events_with_conversion_flag,
    ledger.touchpoint_weights,
    ledger.attributed_touchpoints,
    ledger.attribution_by_model_name,
    ledger.revenue_by_conversion_date,
    sweeps.lookback_window_attribution,
    sweeps.half_life_sweep,
    sweeps.position_split_sweep,
    rules.last_non_direct_attribution,
    rules.engagement_weighted_attribution,
    rules.repeat_order_attribution,
    robots.automated_traffic_users,
    robots.cleaned_traffic_attribution,
    identity.stitch_user_ids,
    identity.stitched_attribution,
    markov.markov_channel_attribution,
    markov.markov_campaign_values,
    shapley.shapley_channel_attribution,
    channels.channel_model_comparison,
    channels.roas_rollup,
    maturity.revenue_maturation,
    maturity.projected_weekly_roas,
    months.model_stability,
    months.roas_change_breakdown,
    channels.daypart_performance,
    campaigns.campaign_model_disagreement,
    campaigns.top_campaigns_by_roas,
    campaigns.fractional_cpa,
    trends.rolling_campaign_roas,
    trends.wasted_spend_streaks,
    trends.campaign_payback,
    trends.cpm_anomalies,
    trends.campaign_response_curves,
    costs.user_acquisition_cost,
    costs.budget_reallocation,
    users.journey_steps,
    users.user_journey_summary,
    users.cross_device_journeys,
    users.landing_page_attribution,
    paths.top_conversion_paths,
    paths.channel_transitions,
    paths.frequent_channel_sequences,
    roles.channel_assists,
    roles.channel_pair_lift,
    roles.touch_frequency_response,
    roles.post_conversion_touches,
    timing.time_to_convert,
    timing.acquisition_cohorts,
    timing.conversion_survival,
    funnel.funnel_stage_attribution,
    funnel.funnel_progression,
    sketches.approx_campaign_reach,
    sketches.approx_converted_users_rollup,
    sketches.approx_journey_quantiles,
    sketches.approx_heavy_hitters,
    sampling.sampled_attribution_estimate,
    sampling.roas_confidence_intervals,
    channel_odds.logistic_channel_attribution,
    scoring.conversion_propensity,
    scoring.order_value_model,
    segments.journey_segments,
    half_lives.learned_decay_half_lives,
    media_mix.media_mix_model,
    incrementality.channel_incrementality,
    holdouts.holdout_lift,
    holdouts.holdout_health_checks,
    holdouts.holdout_model_calibration,
    feed.stream_stage_events,
    feed.stream_feed_lateness,
    traffic.stream_hourly_traffic,
    traffic.stream_visits,
    traffic.stream_journey_state,
    credit.stream_conversion_credit,
    credit.stream_daily_roas,
)
JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
