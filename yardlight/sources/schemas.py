"""Declared schemas of the source tables. All timestamps are UTC."""

SCHEMAS = {
    "yard_gate_events": """
        equipment_visit_id string, equipment_number string, event_type string, event_time timestamp_ntz,
        region_id int, facility_code string, received_at timestamp_ntz""",
    "yard_snapshot_raw": """
        appointment_id string, yard_building_codes string, equipment_id string, is_empty string,
        visit_reason string, updated_timestamp timestamp_ntz, owner string, operator string,
        location_code string, equipment_visit_id string, asset_type string""",
    "inbound_appointments": """
        appointment_id string, record_version string, facility_code string, carrier_code string,
        trailer_id string, status string, unit_count string, creation_datetime string,
        arrival_datetime string, scheduled_datetime timestamp_ntz, checkin_datetime timestamp_ntz""",
    "facility_nodes": """
        node_code string, node_group string, scope string, snapshot_date date, region_id int""",
    "appointments_hourly": """
        facility_code string, facility_type string, facility_region string, country string,
        slot_hour timestamp_ntz, dock_slots int""",
    "load_summary": """
        shipment_id string, final_destination string, account_type string, unit_count int,
        active_vrid string, next_vrid string""",
    "carrier_dwell_raw": """
        load_id string, carrier_code string, trailer_id string, origin_facility string,
        raw_destination string, next_facility string, pickup_date date, delivery_date date,
        current_stage string, load_date date""",
    "landed_files": """
        file_id bigint, channel string, sender string, file_name string, landed_at timestamp_ntz,
        http_status int, body string""",
    "case_events": """
        event_id bigint, case_id bigint, queue_name string, facility_code string, event_type string,
        event_time timestamp_ntz, recorded_at timestamp_ntz, note string""",
    "metric_rows": """
        report_id bigint, export_no bigint, line_no bigint, week string, year string, grain string,
        node string, facility_type string, site_rank string, is_top_20 string, avg_metric string,
        item_count string""",
    "workbook_cells": """
        workbook_id bigint, edition string, sheet_name string, row_no bigint, col_no bigint,
        cell_text string, cell_number double""",
    "lineage_edges": """
        upstream_table string, downstream_table string, job_name string""",
    "job_scripts": """
        script_id bigint, job_name string, sql_text string""",
    "table_registry": """
        table_name string, is_snapshot boolean, column_names array<string>""",
    "job_changes": """
        change_id bigint, job_name string, key_columns array<string>, current_sql string, proposed_sql string""",
}

# Source tables that contain repeated snapshots of the same entities.
SNAPSHOT_SOURCES = ("yard_snapshot_raw", "facility_nodes")
