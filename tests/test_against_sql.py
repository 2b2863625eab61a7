"""Every query that has a SQL statement of its result matches it, row for row."""

from __future__ import annotations

import pytest

from routeseq.plans import feed_tables as ft
from routeseq.plans import line_tables as lt
from routeseq.plans import stored_tables as st
from routeseq.plans import wide_tables as wt
from routeseq.streaming import feed_streams as fs
from routeseq.streaming import wide_streams as ws

from .compare import assert_same, duck
from .conftest import data_dir

CASES = {
    "station_visits": (lt.station_visits, lt.STATION_VISITS_SQL),
    "station_visits_quality": (lt.station_visits_quality, lt.STATION_VISITS_QUALITY_SQL),
    "units_in_progress": (lt.units_in_progress, lt.UNITS_IN_PROGRESS_SQL),
    "timed_measurements": (lt.timed_measurements, lt.TIMED_MEASUREMENTS_SQL),
    "out_of_control_days": (lt.out_of_control_days, lt.OUT_OF_CONTROL_DAYS_SQL),
    "failure_drivers": (lt.failure_drivers, lt.FAILURE_DRIVERS_SQL),
    "recent_failure_rate": (lt.recent_failure_rate, lt.RECENT_FAILURE_RATE_SQL),
    "lead_time_survival": (lt.lead_time_survival, lt.LEAD_TIME_SURVIVAL_SQL),
    "line_throughput": (wt.line_throughput, wt.LINE_THROUGHPUT_SQL),
    "station_dwell_times": (ft.station_dwell_times, ft.STATION_DWELL_TIMES_SQL),
    "feed_vs_export_agreement": (ft.feed_vs_export_agreement, ft.FEED_VS_EXPORT_AGREEMENT_SQL),
    "column_catalog": (wt.column_catalog, wt.COLUMN_CATALOG_SQL),
    "fill_categorical": (wt.fill_categorical, wt.FILL_CATEGORICAL_SQL),
    "route_keys": (wt.route_keys, wt.ROUTE_KEYS_SQL),
    "melt_events": (wt.melt_events, wt.MELT_EVENTS_SQL),
    "merge_route_keys": (wt.merge_route_keys, wt.MERGE_ROUTE_KEYS_SQL),
    "tick_span": (wt.tick_span, wt.TICK_SPAN_SQL),
    "event_coverage": (wt.event_coverage, wt.EVENT_COVERAGE_SQL),
    "wide_event_total": (wt.wide_event_total, wt.WIDE_EVENT_TOTAL_SQL),
    "any_violation": (wt.any_violation, wt.ANY_VIOLATION_SQL),
    "null_profile": (wt.null_profile, wt.NULL_PROFILE_SQL),
    "null_report": (wt.null_report, wt.NULL_REPORT_SQL),
    "duplicate_ids": (wt.duplicate_ids, wt.DUPLICATE_IDS_SQL),
    "label_conflicts": (wt.label_conflicts, wt.LABEL_CONFLICTS_SQL),
    "orphan_ids": (wt.orphan_ids, wt.ORPHAN_IDS_SQL),
    "numeric_feature_profile": (wt.numeric_feature_profile, wt.NUMERIC_FEATURE_PROFILE_SQL),
    "category_value_counts": (wt.category_value_counts, wt.CATEGORY_VALUE_COUNTS_SQL),
    "dedupe_labels": (wt.dedupe_labels, wt.DEDUPE_LABELS_SQL),
    "route_summary": (wt.route_summary, wt.ROUTE_SUMMARY_SQL),
    "row_counts": (wt.row_counts, wt.ROW_COUNTS_SQL),
    "filter_rows": (ft.filter_rows, ft.FILTER_ROWS_SQL),
    "project_columns": (ft.project_columns, ft.PROJECT_COLUMNS_SQL),
    "union_events": (ft.union_events, ft.UNION_EVENTS_SQL),
    "rank_events": (ft.rank_events, ft.RANK_EVENTS_SQL),
    "event_gaps": (ft.event_gaps, ft.EVENT_GAPS_SQL),
    "station_jumps": (ft.station_jumps, ft.STATION_JUMPS_SQL),
    "tick_hour": (ft.tick_hour, ft.TICK_HOUR_SQL),
    "tick_day_of_week": (ft.tick_day_of_week, ft.TICK_DAY_OF_WEEK_SQL),
    "work_shift": (ft.work_shift, ft.WORK_SHIFT_SQL),
    "station_token": (ft.station_token, ft.STATION_TOKEN_SQL),
    "first_events": (ft.first_events, ft.FIRST_EVENTS_SQL),
    "sequence_length": (ft.sequence_length, ft.SEQUENCE_LENGTH_SQL),
    "busiest_entities": (ft.busiest_entities, ft.BUSIEST_ENTITIES_SQL),
    "station_transitions": (ft.station_transitions, ft.STATION_TRANSITIONS_SQL),
    "rework_revisits": (ft.rework_revisits, ft.REWORK_REVISITS_SQL),
    "build_event_log": (st.build_event_log, st.BUILD_EVENT_LOG_SQL),
    "enrich_events": (st.enrich_events, st.ENRICH_EVENTS_SQL),
    "check_event_count": (st.check_event_count, st.CHECK_EVENT_COUNT_SQL),
    "check_tick_order": (st.check_tick_order, st.CHECK_TICK_ORDER_SQL),
    "check_gaps": (st.check_gaps, st.CHECK_GAPS_SQL),
    "check_row_count": (st.check_row_count, st.CHECK_ROW_COUNT_SQL),
    "check_array_lengths": (st.check_array_lengths, st.CHECK_ARRAY_LENGTHS_SQL),
    "sequence_summary": (st.sequence_summary, st.SEQUENCE_SUMMARY_SQL),
    "path_id": (st.path_id, st.PATH_ID_SQL),
    "attach_labels": (st.attach_labels, st.ATTACH_LABELS_SQL),
    "station_failure_rates": (st.station_failure_rates, st.STATION_FAILURE_RATES_SQL),
    "path_failure_rates": (st.path_failure_rates, st.PATH_FAILURE_RATES_SQL),
    "shift_event_counts": (st.shift_event_counts, st.SHIFT_EVENT_COUNTS_SQL),
    "ingest_lake": (st.ingest_lake, st.INGEST_LAKE_SQL),
    "sort_null_report": (st.sort_null_report, st.SORT_NULL_REPORT_SQL),
    "write_csv_report": (st.write_csv_report, st.WRITE_CSV_REPORT_SQL),
    "run_metrics": (st.run_metrics, st.RUN_METRICS_SQL),
    "write_lake": (st.write_lake, st.WRITE_LAKE_SQL),
    "scan_lake": (st.scan_lake, st.SCAN_LAKE_SQL),
    "read_lake_partition": (st.read_lake_partition, st.READ_LAKE_PARTITION_SQL),
    "write_by_entity": (st.write_by_entity, st.WRITE_BY_ENTITY_SQL),
    "append_events": (st.append_events, st.APPEND_EVENTS_SQL),
    "stream_event_log": (ws.stream_event_log, ws.STREAM_EVENT_LOG_SQL),
    "stream_route_keys": (ws.stream_route_keys, ws.STREAM_ROUTE_KEYS_SQL),
    "stream_null_profile": (ws.stream_null_profile, ws.STREAM_NULL_PROFILE_SQL),
    "stream_station_counts": (fs.stream_station_counts, fs.STREAM_STATION_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    query, sql = CASES[name]
    d = data_dir(folder)
    assert_same(query(spark, d), duck(d), sql)
