"""The jobs that have reference SQL, with that SQL."""

from fieldbook.plans import (
    ads,
    batches,
    deliveries,
    kyc,
    loans,
    quality,
    reactors,
    rides,
    settlements,
    swaps,
    tracks,
    triage,
    trips,
    vitals,
)

CASES = [
    (kyc.kyc_load, kyc.TYPED_PROFILES_SQL),
    (kyc.publish_screening_queue, kyc.SCREENING_QUEUE_SQL),
    (kyc.loose_email_profiles, kyc.LOOSE_EMAIL_SQL),
    (kyc.risk_stats, kyc.RISK_STATS_SQL),
    (kyc.riskiest_city_strict, kyc.RISKIEST_CITY_SQL),
    (kyc.riskiest_city_loose, kyc.RISKIEST_CITY_LOOSE_SQL),
    (settlements.settlement_load, settlements.TYPED_SETTLEMENTS_SQL),
    (settlements.publish_enrichment, settlements.ENRICHMENT_SQL),
    (settlements.merchants_without_success, settlements.UNSETTLED_SQL),
    (settlements.merchant_net_rank, settlements.RANK_MERCHANTS_SQL),
    (settlements.publish_monthly_net, settlements.MONTHLY_NET_SQL),
    (settlements.daily_status, settlements.DAILY_STATUS_SQL),
    (settlements.review_queue_exposure, settlements.QUEUE_EXPOSURE_SQL),
    (vitals.vitals_load, vitals.TYPED_OBSERVATIONS_SQL),
    (vitals.publish_alerting, vitals.CLASSIFIED_SQL),
    (vitals.latest_per_patient, vitals.LATEST_SQL),
    (vitals.care_team_alerts, vitals.TEAM_ALERTS_SQL),
    (vitals.care_team_daily_alerts, vitals.DAILY_TEAM_ALERTS_SQL),
    (vitals.patient_alert_summary, vitals.PATIENT_SUMMARY_SQL),
    (reactors.reactor_load, reactors.TYPED_RUNS_SQL),
    (reactors.publish_run_report, reactors.RUN_REPORT_SQL),
    (reactors.run_yield_rank, reactors.YIELD_RANK_SQL),
    (reactors.yield_per_facility, reactors.FACILITY_YIELD_SQL),
    (ads.engagement_metrics, ads.ENGAGEMENT_SQL),
    (ads.publish_campaign_performance, ads.CAMPAIGN_PERFORMANCE_SQL),
    (ads.top_spend_campaigns, ads.TOP_CAMPAIGNS_SQL),
    (ads.publish_campaign_daily, ads.CAMPAIGN_DAILY_SQL),
    (ads.engagement_band_mix, ads.BAND_MIX_SQL),
    (ads.channel_performance, ads.CHANNEL_SUMMARY_SQL),
    (reactors.reactor_month_output, reactors.MONTHLY_OUTPUT_SQL),
    (trips.partner_on_time_rank, trips.ON_TIME_RANK_SQL),
    (trips.trip_load, trips.TYPED_TRIPS_SQL),
    (trips.metrics_per_trip, trips.TRIP_METRICS_SQL),
    (trips.publish_partner_summary, trips.PARTNER_SUMMARY_SQL),
    (trips.delayed_long_trips, trips.SIGNIFICANT_DELAYS_SQL),
    (trips.worst_reason, trips.WORST_REASON_SQL),
    (trips.monthly_partner_delay, trips.PARTNER_MONTHLY_SQL),
    (deliveries.publish_delayed_orders, deliveries.DELAYED_ORDERS_SQL),
    (deliveries.most_delayed_partner, deliveries.WORST_PARTNER_SQL),
    (deliveries.highest_mean_delay_reason, deliveries.WORST_REASON_SQL),
    (swaps.swap_load, swaps.SWAP_LOAD_SQL),
    (swaps.energy_report, swaps.SWAP_MONTHLY_ENERGY_SQL),
    (swaps.leading_battery, swaps.TOP_BATTERY_SQL),
    (swaps.monthly_type_rank, swaps.MONTHLY_TYPE_RANK_SQL),
    (swaps.station_monthly_volume, swaps.STATION_MONTHLY_SQL),
    (loans.loan_load, loans.TYPED_LOANS_SQL),
    (loans.publish_circulation_report, loans.CATEGORY_BORROWS_SQL),
    (loans.most_borrowed_category, loans.TOP_CATEGORY_SQL),
    (loans.member_loan_activity, loans.MEMBER_ACTIVITY_SQL),
    (loans.category_top_books, loans.TOP_BOOKS_SQL),
    (rides.loyal_customer_ids, rides.LOYAL_SQL),
    (rides.publish_discounted_rides, rides.DISCOUNT_SQL),
    (rides.three_longest_rides, rides.LONGEST_SQL),
    (rides.three_top_earners, rides.TOP_EARNERS_SQL),
    (rides.earnings_rank, rides.DRIVER_RANK_SQL),
    (rides.frequent_routes, rides.TOP_ROUTES_SQL),
    (kyc.strict_email_profiles, kyc.STRICT_EMAIL_SQL),
    (kyc.review_queue_profiles, kyc.REVIEW_QUEUE_SQL),
    (settlements.enriched_settlements, settlements.ENRICHMENT_SQL),
    (vitals.classified_readings, vitals.CLASSIFIED_SQL),
    (reactors.runs_with_metrics, reactors.RUN_METRICS_SQL),
    (reactors.runs_with_reactors, reactors.RUN_REPORT_SQL),
    (ads.impressions_with_campaigns, ads.CAMPAIGN_JOIN_SQL),
    (ads.campaign_summary, ads.CAMPAIGN_PERFORMANCE_SQL),
    (trips.partner_delay_summary, trips.PARTNER_SUMMARY_SQL),
    (swaps.swaps_with_month, swaps.SWAP_MONTH_SQL),
    (swaps.valid_monthly_swaps, swaps.VALID_SWAPS_SQL),
    (swaps.monthly_energy_per_type, swaps.SWAP_MONTHLY_ENERGY_SQL),
    (loans.loans_with_days, loans.LOAN_DAYS_SQL),
    (loans.valid_returned_loans, loans.VALID_LOANS_SQL),
    (loans.category_popularity, loans.CATEGORY_BORROWS_SQL),
    (deliveries.orders_with_delay, deliveries.ORDER_WITH_DELAY_SQL),
    (deliveries.orders_delayed_past_threshold, deliveries.DELAYED_ORDERS_SQL),
    (rides.discounted_rides, rides.DISCOUNT_SQL),
    (kyc.current_profile_per_merchant, kyc.CURRENT_PROFILES_SQL),
    (settlements.settlement_repeats, settlements.REPEAT_AUDIT_SQL),
    (settlements.publish_current_settlements, settlements.CURRENT_SETTLEMENTS_SQL),
    (vitals.patient_alert_episodes, vitals.ALERT_EPISODES_SQL),
    (reactors.reactor_month_occupancy, reactors.OCCUPANCY_SQL),
    (triage.passed_over_cases, triage.OVERTAKEN_SQL),
    (batches.batch_outlook, batches.POTENCY_OUTLOOK_SQL),
    (tracks.ranked_artists, tracks.ARTIST_LEADERBOARD_SQL),
    (loans.publish_also_borrowed, loans.ALSO_BORROWED_SQL),
    (settlements.publish_merchant_statements, settlements.STATEMENTS_SQL),
    (settlements.segmented_merchants, settlements.SEGMENTS_SQL),
    (settlements.flagged_amounts, settlements.UNUSUAL_AMOUNTS_SQL),
    (quality.raw_data_quality, quality.DATA_QUALITY_SQL),
    (rides.monthly_retention, rides.RETENTION_SQL),
    (rides.pooling_plan, rides.POOLING_SQL),
    (vitals.care_team_heart_rate_quantiles, vitals.TEAM_HEART_RATE_QUANTILES_SQL),
]
