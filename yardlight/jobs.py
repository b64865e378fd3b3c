"""Registry of all job entry points. Each takes ``(spark, data_dir)`` and keyword options, and returns a DataFrame."""

from yardlight.plans.carriers.consolidate import (
    carrier_consolidate_dry_run,
    carrier_feed_consolidate,
    carrier_gap_backfill,
)
from yardlight.plans.carriers.daily import carrier_daily_run
from yardlight.plans.carriers.enrich import (
    carrier_dwell_enrich,
    carrier_risk_summary,
    load_first_appointment,
)
from yardlight.plans.carriers.files import (
    carrier_feed_file_report,
    carrier_feed_normalize,
    carrier_feed_read,
)
from yardlight.plans.carriers.mapping import (
    carrier_destination_mapping,
    carrier_unmapped_destinations,
)
from yardlight.plans.carriers.quality import (
    carrier_blank_history,
    carrier_duplicate_report,
    carrier_feed_silence,
)
from yardlight.plans.carriers.routes import multi_stop_final_run
from yardlight.plans.carriers.transfers import warehouse_transfer_lanes
from yardlight.plans.dashboards.datasets import (
    dashboard_dataset_load,
    dashboard_highest_delays,
    dashboard_highest_forecasts,
)
from yardlight.plans.dashboards.delays import arrival_delay_attribution
from yardlight.plans.dashboards.forecast import facility_arrival_forecast
from yardlight.plans.dashboards.outlook import facility_inbound_outlook
from yardlight.plans.dashboards.scheduling import dock_capacity_use
from yardlight.plans.disruptions.cases import case_open_intervals, case_resolution_times
from yardlight.plans.disruptions.export import (
    disruption_shift_export,
    ticket_snapshot_insert,
)
from yardlight.plans.disruptions.shift_reports import (
    shift_balance_gate,
    shift_tracker_append,
    tracker_trends,
)
from yardlight.plans.governance.gate import change_governance_gate
from yardlight.plans.governance.health import table_health_check
from yardlight.plans.governance.lineage import lineage_blast_radius, lineage_reconcile
from yardlight.plans.governance.preview import query_preview
from yardlight.plans.governance.scripts import job_schema_check, job_table_usage
from yardlight.plans.governance.sql_safety import job_sql_audit
from yardlight.plans.reports.build import metric_completeness_check, metric_report_build
from yardlight.plans.reports.exports import metric_export_diff
from yardlight.plans.reports.rollups import metric_rollup_pivot, metric_top_sites
from yardlight.plans.reports.sheets import metric_report_sheet
from yardlight.plans.reports.uploads import metric_csv_cells, metric_csv_validate
from yardlight.plans.reports.workbooks import workbook_cell_diff, workbook_diff_summary
from yardlight.plans.review.dwell import (
    approx_dwell_percentiles,
    detention_scorecard,
    floored_dwell_average,
    inbound_dwell_flash,
    open_visits_stale_guard,
)
from yardlight.plans.review.prediction import long_dwell_prediction
from yardlight.plans.review.throughput import (
    approx_distinct_trailers,
    shift_yard_counts,
    weekly_metric_cube,
    weekly_review_bridge,
)
from yardlight.plans.review.weekly import weekly_review_run
from yardlight.plans.shipments.agreement import shipment_feed_agreement
from yardlight.plans.shipments.drift import shipment_eta_drift
from yardlight.plans.shipments.outages import shipment_poll_outages
from yardlight.plans.shipments.upsert import (
    shipment_payload_normalize,
    shipment_poll_report,
    shipment_poll_upsert,
    shipment_upsert_dry_run,
)
from yardlight.plans.yard.appointments import (
    appointment_cast_audit,
    appointment_delivery_load,
    appointment_latest_version,
    trailer_fallback_appointment,
)
from yardlight.plans.yard.audits import (
    gate_event_lateness,
    snapshot_parallel_run,
    visit_sequence_audit,
)
from yardlight.plans.yard.facilities import (
    facility_dimension,
    facility_master_audit,
    shared_yard_campuses,
)
from yardlight.plans.yard.history import processed_trailers, yard_history_append
from yardlight.plans.yard.monitors import (
    appointment_match_coverage,
    approx_key_overlap,
    facility_zero_inbound,
    network_dwell_sanity,
    snapshot_daily_totals,
    snapshot_grain_violations,
    weekly_key_overlap,
)
from yardlight.plans.yard.positions import yard_daily_inventory, yard_latest_positions
from yardlight.plans.yard.snapshot import yard_snapshot_corrected, yard_snapshot_publish
from yardlight.plans.yard.visits import visit_lifecycle
from yardlight.plans.yard.wide import yard_snapshot_wide
from yardlight.streaming.alerts import stream_dwell_alerts
from yardlight.streaming.cases import stream_case_backlog
from yardlight.streaming.feeds import stream_carrier_feed_ingest
from yardlight.streaming.polls import stream_poll_heartbeat, stream_shipment_upsert
from yardlight.streaming.yard import stream_visit_state, stream_yard_positions

JOBS = (
    carrier_feed_consolidate,
    carrier_consolidate_dry_run,
    carrier_gap_backfill,
    carrier_daily_run,
    carrier_dwell_enrich,
    load_first_appointment,
    carrier_risk_summary,
    carrier_feed_read,
    carrier_feed_normalize,
    carrier_feed_file_report,
    carrier_blank_history,
    carrier_feed_silence,
    carrier_unmapped_destinations,
    carrier_destination_mapping,
    multi_stop_final_run,
    carrier_duplicate_report,
    warehouse_transfer_lanes,
    dashboard_dataset_load,
    dashboard_highest_forecasts,
    dashboard_highest_delays,
    arrival_delay_attribution,
    facility_arrival_forecast,
    dock_capacity_use,
    facility_inbound_outlook,
    case_open_intervals,
    case_resolution_times,
    ticket_snapshot_insert,
    disruption_shift_export,
    shift_balance_gate,
    shift_tracker_append,
    tracker_trends,
    change_governance_gate,
    table_health_check,
    lineage_blast_radius,
    query_preview,
    job_table_usage,
    job_schema_check,
    job_sql_audit,
    lineage_reconcile,
    metric_report_build,
    metric_report_sheet,
    metric_completeness_check,
    metric_export_diff,
    metric_rollup_pivot,
    metric_top_sites,
    metric_csv_validate,
    metric_csv_cells,
    workbook_cell_diff,
    workbook_diff_summary,
    floored_dwell_average,
    approx_dwell_percentiles,
    open_visits_stale_guard,
    inbound_dwell_flash,
    detention_scorecard,
    long_dwell_prediction,
    shift_yard_counts,
    weekly_review_bridge,
    weekly_metric_cube,
    weekly_review_run,
    approx_distinct_trailers,
    shipment_feed_agreement,
    shipment_eta_drift,
    shipment_payload_normalize,
    shipment_poll_report,
    shipment_poll_outages,
    shipment_poll_upsert,
    shipment_upsert_dry_run,
    appointment_latest_version,
    trailer_fallback_appointment,
    appointment_cast_audit,
    appointment_delivery_load,
    facility_dimension,
    facility_master_audit,
    shared_yard_campuses,
    yard_history_append,
    processed_trailers,
    snapshot_daily_totals,
    facility_zero_inbound,
    network_dwell_sanity,
    snapshot_grain_violations,
    appointment_match_coverage,
    weekly_key_overlap,
    approx_key_overlap,
    yard_latest_positions,
    yard_daily_inventory,
    yard_snapshot_publish,
    yard_snapshot_corrected,
    visit_lifecycle,
    yard_snapshot_wide,
    gate_event_lateness,
    visit_sequence_audit,
    snapshot_parallel_run,
    stream_dwell_alerts,
    stream_case_backlog,
    stream_carrier_feed_ingest,
    stream_shipment_upsert,
    stream_poll_heartbeat,
    stream_visit_state,
    stream_yard_positions,
)
