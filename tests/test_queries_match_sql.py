"""Each job's rows equal an independent plain-SQL statement run in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from fleetgap.plans import catalog_rules, evidence, feed, query_sql, steps, unseen

JOBS = {
    # stage results
    "unseen_aircraft": unseen.unseen_aircraft,
    "seen_aircraft": unseen.seen_aircraft,
    "registry_coverage": unseen.registry_coverage,
    "latest_operator": unseen.latest_operator,
    "last_flight_by_carrier": unseen.last_flight_by_carrier,
    "last_flight_by_tail": unseen.last_flight_by_tail,
    "carrier_names": unseen.carrier_names,
    "unseen_with_operator": unseen.unseen_with_operator,
    "unseen_airline_fleet": unseen.unseen_airline_fleet,
    # fleet reports
    "count_by_model": unseen.count_by_model,
    "count_by_model_airline": unseen.count_by_model_airline,
    "count_by_aircraft_type": unseen.count_by_aircraft_type,
    "count_by_code_prefix": unseen.count_by_code_prefix,
    "catalog_by_prefix": unseen.catalog_by_prefix,
    "airline_totals": unseen.airline_totals,
    "airline_positions": unseen.airline_positions,
    "airline_model_breakdown": unseen.airline_model_breakdown,
    "tier_models": unseen.tier_models,
    "model_report_labels": unseen.model_report_labels,
    "unseen_by_manufacturer": unseen.unseen_by_manufacturer,
    "unseen_by_airline": unseen.unseen_by_airline,
    "airline_fleet_coverage": unseen.airline_fleet_coverage,
    "coverage_by_airline": unseen.coverage_by_airline,
    "coverage_by_model_family": unseen.coverage_by_model_family,
    "fleet_coverage_subtotals": unseen.fleet_coverage_subtotals,
    "coverage_by_aircraft_type": unseen.coverage_by_aircraft_type,
    "unseen_since_last_flight": unseen.unseen_since_last_flight,
    "daily_unseen_airline_counts": unseen.daily_unseen_airline_counts,
    "feed_gap_days": unseen.feed_gap_days,
    "count_by_model_group": unseen.count_by_model_group,
    "top_model_groups": unseen.top_model_groups,
    "catalog_group_report": unseen.catalog_group_report,
    # text rules
    "normalize_models": catalog_rules.normalize_models,
    "normalize_manufacturers": catalog_rules.normalize_manufacturers,
    "model_groups": catalog_rules.model_groups,
    "aircraft_type_labels": catalog_rules.aircraft_type_labels,
    # feed profiles
    "distinct_addresses": feed.distinct_addresses,
    "key_cardinality": feed.key_cardinality,
    "identify_addresses": feed.identify_addresses,
    "registered_addresses": feed.registered_addresses,
    "count_by_type_operator": feed.count_by_type_operator,
    "identify_receiver_addresses": feed.identify_receiver_addresses,
    "receiver_match_rates": feed.receiver_match_rates,
    "feed_match_profile": feed.feed_match_profile,
    "feed_quality_by_day": feed.feed_quality_by_day,
    "snapshot_consistency": feed.snapshot_consistency,
    "daily_coverage": feed.daily_coverage,
    "carrier_name_conflicts": feed.carrier_name_conflicts,
    "shared_registry_addresses": feed.shared_registry_addresses,
    "unregistered_tails": feed.unregistered_tails,
    "deregistered_addresses_seen": feed.deregistered_addresses_seen,
    "registry_quality_profile": feed.registry_quality_profile,
    "flight_quality_profile": feed.flight_quality_profile,
    "registration_mismatches": feed.registration_mismatches,
    "feed_quality_by_operator": feed.feed_quality_by_operator,
    "coverage_by_registrant_state": feed.coverage_by_registrant_state,
    "receiver_coverage_gap": feed.receiver_coverage_gap,
    # evidence behind the reports
    "reports_per_hour_profile": evidence.reports_per_hour_profile,
    "consolidate_airframes": evidence.consolidate_airframes,
    "check_operator_codes": evidence.check_operator_codes,
    "explain_unseen_aircraft": evidence.explain_unseen_aircraft,
    "merge_transponder_sources": evidence.merge_transponder_sources,
    "match_owners_to_airlines": evidence.match_owners_to_airlines,
    "flights_with_airline_name": evidence.flights_with_airline_name,
    "flights_from_reports": evidence.flights_from_reports,
    "unseen_traffic_by_airport": evidence.unseen_traffic_by_airport,
    "operator_periods": evidence.operator_periods,
    "match_flights_to_registrations": evidence.match_flights_to_registrations,
    # single steps
    "read_flights": steps.read_flights,
    "good_sightings": steps.good_sightings,
    "sighting_fields": steps.sighting_fields,
    "distinct_airframes": steps.distinct_airframes,
    "registry_keys": steps.registry_keys,
    "filter_matched": steps.filter_matched,
    "match_rates": steps.match_rates,
    "attach_carrier_name": steps.attach_carrier_name,
    "attach_model": steps.attach_model,
    "filter_models": steps.filter_models,
    "fixed_wing": steps.fixed_wing,
    "catalog_in_prefixes": steps.catalog_in_prefixes,
    "merge_prefixes": steps.merge_prefixes,
    "rows_in_top_groups": steps.rows_in_top_groups,
    "count_by_group_manufacturer": steps.count_by_group_manufacturer,
    "with_clean_address": steps.with_clean_address,
    "with_tail_number": steps.with_tail_number,
    "with_code_prefix": steps.with_code_prefix,
    "with_aircraft_type_label": steps.with_aircraft_type_label,
    "with_plane_label": steps.with_plane_label,
    "query_views": steps.query_views,
}


def test_flattened_feed_matches_sql(spark, mid_dir, odd_dir, scratch):
    from fleetgap.plans import ingest

    for i, folder in enumerate((mid_dir, odd_dir)):
        dst = f"{scratch}/flat{i}"
        flat = ingest.flatten_feed_snapshots(spark, folder, dst)
        assert_same_rows(flat, folder, query_sql("flatten_feed_snapshots"))
        entries = spark.read.parquet(f"{folder}/feed_snapshots.parquet").selectExpr("explode(ac_list)").count()
        assert flat.count() + ingest.quarantined_feed_entries(spark, dst).count() == entries
