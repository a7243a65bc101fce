"""The lake's input tables. Explicit schemas avoid a schema inference job per query and allow streaming reads."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "pings": """
        ping_id BIGINT, device_id BIGINT, event_ts TIMESTAMP, lat DOUBLE, lon DOUBLE, intersection_id STRING,
        region STRING, speed_kmh DOUBLE, incident_type STRING, note STRING, agency STRING, feed_key STRING,
        received_at TIMESTAMP""",
    "intersections": """
        intersection_id STRING, region STRING, streets STRING, lat DOUBLE, lon DOUBLE, control_type STRING,
        lanes INT""",
    "staged_lines": "file_key STRING, line_no INT, line_text STRING",
    "landing_objects": "object_key STRING, modified_at TIMESTAMP, content BINARY",
    "ingest_requests": """
        request_id BIGINT, requested_at TIMESTAMP, bucket STRING, object_key STRING, manifest_key STRING""",
    "access_log": """
        event_id BIGINT, ts TIMESTAMP, principal_arn STRING, identity_type STRING, action STRING, resource STRING,
        succeeded BOOLEAN, issued_session STRING, source_ip STRING, context MAP<STRING, STRING>""",
    "policy_rules": """
        sid STRING, policy STRING, effect STRING, principals ARRAY<STRING>, actions ARRAY<STRING>,
        negate_actions BOOLEAN, resources ARRAY<STRING>,
        conditions ARRAY<STRUCT<op: STRING, key: STRING, vals: ARRAY<STRING>>>""",
    "policy_snapshots": """
        snapshot_id BIGINT, snapshot_ts TIMESTAMP, key_arn STRING, rotation_enabled BOOLEAN, policy_json STRING""",
    "rotation_log": """
        event_id BIGINT, ts TIMESTAMP, secret_id STRING, version_id STRING, step STRING, http_status INT,
        key_id STRING, old_key_id STRING""",
    "weather_calls": """
        call_id BIGINT, called_at TIMESTAMP, secret_id STRING, key_id STRING, lat DOUBLE, lon DOUBLE,
        http_status INT, temp_c DOUBLE, precip_mm DOUBLE, sky STRING""",
}
SCHEMAS["recent_calls"] = f"{SCHEMAS['access_log']}, arrived_at TIMESTAMP"

ROW_HASH_EXPR = "xxhash64(_metadata.file_path, _metadata.row_index)"
"""A pseudo-random hash for each stored row. It distinguishes duplicates and is stable across runs and retries."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
