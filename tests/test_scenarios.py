"""KMS key attack and key rotation scenarios with hand-written expected results. All names are fictional."""

import pytest

from pinglake.operators.access_audit import build_paging_alerts
from pinglake.operators.access_rules import with_verdicts
from pinglake.operators.rotations import (
    find_unrevoked_keys,
    flag_untested_promotions,
    build_version_history,
)
from pinglake.queries.catalog import load_duckdb_sql
from pinglake.sources.tables import SCHEMAS, read_table
from pinglake.streaming.backfill import backfill
from pinglake.streaming.security import ViolationCounts
from pinglake.workspace import create_scratch_folder
from tests.comparing import assert_same_rows, run_sql

KMS_KEY_ARN = "arn:demo:kms:zone-a:acct:key/lake-1"
EMERGENCY_ROLE = "arn:demo:iam::acct:role/EmergencyReader"
DEFAULT_REQUEST_CONTEXT = {
    "requested_region": "zone-a",
    "secure_transport": "true",
    "mfa_present": "true",
    "mfa_age": "60",
}
KEY_PROTECTION_SIDS = ["KeysBelongToSteward", "NoKeyChangeByOthers"]

# Each case is (role, action, request context overrides, expected verdict, expected deciding rule SIDs).
ACCESS_CASES = {
    "admin decrypts": ("Admin", "kms:Decrypt", {}, "denied", ["NoPlaintextForOthers"]),
    "admin rewrites the key policy": (
        "Admin",
        "kms:PutKeyPolicy",
        {},
        "denied",
        KEY_PROTECTION_SIDS,
    ),
    "admin stops the trail": (
        "Admin",
        "cloudtrail:StopLogging",
        {},
        "denied",
        ["TrailStaysOn"],
    ),
    "admin schedules deletion": (
        "Admin",
        "kms:ScheduleKeyDeletion",
        {},
        "denied",
        KEY_PROTECTION_SIDS,
    ),
    "emergency without MFA": (
        "EmergencyReader",
        "kms:Decrypt",
        {"mfa_present": "false"},
        "not_granted",
        [],
    ),
    "root decrypts": (
        None,
        "kms:Decrypt",
        {},
        "denied",
        ["NoPlaintextForOthers", "OwnerOnlyForRescue"],
    ),
    "true emergency": (
        "EmergencyReader",
        "kms:Decrypt",
        {},
        "allowed",
        ["EmergencyRead"],
    ),
    "stolen job session": (
        "FeedLoader",
        "kms:Decrypt",
        {"project": "road-telemetry"},
        "not_granted",
        [],
    ),
    "emergency with stale MFA": (
        "EmergencyReader",
        "kms:Decrypt",
        {"mfa_age": "901"},
        "not_granted",
        [],
    ),
    "admin re-encrypts": (
        "Admin",
        "kms:ReEncryptFrom",
        {},
        "denied",
        ["NoPlaintextForOthers"],
    ),
    "other zone": (
        "EmergencyReader",
        "kms:Decrypt",
        {"requested_region": "zone-b"},
        "denied",
        ["KeysStayInHomeZone"],
    ),
    "admin stops monitoring": (
        "Admin",
        "guardduty:DeleteDetector",
        {},
        "denied",
        ["MonitorsStayOn"],
    ),
    "account leaves": (
        "Admin",
        "organizations:LeaveOrganization",
        {},
        "denied",
        ["AccountStaysInOrg"],
    ),
    "clear channel": (
        "EmergencyReader",
        "kms:Decrypt",
        {"secure_transport": "false"},
        "denied",
        ["NoClearChannel"],
    ),
}


def calls(spark, *rows: tuple):
    """Build an access log of successful calls from (role or None for root, action, resource, context) tuples."""
    events_df = spark.createDataFrame(
        [(event_id, *row) for event_id, row in enumerate(rows)],
        "event_id BIGINT, role STRING, action STRING, resource STRING, context MAP<STRING, STRING>",
    )
    return events_df.selectExpr(
        "*",
        "timestamp_seconds(event_id) AS ts",
        "nvl(concat('arn:demo:sts::acct:assumed-role/', role, '/desk'), 'arn:demo:iam::acct:root') AS principal_arn",
        "nvl2(role, 'AssumedRole', 'Root') AS identity_type",
        "true AS succeeded",
    )


def create_rotation_log(spark, *steps: tuple):
    """Build a secret rotation log where v1 becomes current, followed by ``steps`` (step, HTTP status, old key ID) for v2."""
    v1_steps = [
        ("createSecret", 200, None),
        ("testSecret", 200, None),
        ("finishSecret", None, None),
    ]
    rows = [("v1", "k1", *step) for step in v1_steps] + [
        ("v2", "k2", *step) for step in steps
    ]
    schema = "event_id BIGINT, version_id STRING, key_id STRING, step STRING, http_status INT, old_key_id STRING"
    log_df = spark.createDataFrame(
        [(event_id, *row) for event_id, row in enumerate(rows)], schema
    )
    return log_df.selectExpr(
        "*", "timestamp_seconds(event_id) AS ts", "'weather' AS secret_id"
    )


def test_access_cases_return_expected_verdicts_and_deciding_rules(spark, small_tables):
    log_df = calls(
        spark,
        *(
            (role, action, KMS_KEY_ARN, DEFAULT_REQUEST_CONTEXT | overrides)
            for role, action, overrides, *_ in ACCESS_CASES.values()
        ),
    )
    verdict_rows = (
        with_verdicts(log_df, read_table(spark, small_tables, "policy_rules"))
        .orderBy("event_id")
        .collect()
    )
    actual = {
        name: (row.verdict, row.deciding_sids)
        for name, row in zip(ACCESS_CASES, verdict_rows, strict=True)
    }
    assert actual == {name: case[3:] for name, case in ACCESS_CASES.items()}


def test_authorized_emergency_access_triggers_paging_alert(spark):
    roles = (EMERGENCY_ROLE, f"{EMERGENCY_ROLE}Drill")
    log_df = calls(
        spark,
        *(("Admin", "sts:AssumeRole", role, DEFAULT_REQUEST_CONTEXT) for role in roles),
    )
    assert [row.event_id for row in build_paging_alerts(log_df).collect()] == [0]


@pytest.mark.parametrize("n_rules", [22, 1000])
def test_streaming_violations_match_batch_regardless_of_rule_count(
    spark, small_tables, n_rules
):
    patterns = ["kms:Decrypt", "s3:Get*", "s3:*", "*:Assume*", "*", "service{}:Call"]
    extra_rules = [
        (
            f"Own{n}",
            "identity",
            "Deny",
            [f"*{n:03d}"],
            [patterns[n % 6].format(n)],
            n % 50 == 0,
            ["*"],
            [],
        )
        for n in range(n_rules - 22)
    ]
    base_rules_df, log_df = (
        read_table(spark, small_tables, name) for name in ("policy_rules", "access_log")
    )
    rules_df = base_rules_df.union(
        spark.createDataFrame(extra_rules, SCHEMAS["policy_rules"])
    )
    work_dir = create_scratch_folder(spark, "test")
    job = ViolationCounts(spark, work_dir.path("violations"), rules_df)
    backfill([log_df], work_dir, job.start)

    expected = run_sql(
        load_duckdb_sql("stream_access_violations"),
        small_tables,
        policy_rules=rules_df.toArrow(),
    )
    assert_same_rows(job.table.read(), expected)
    batch_violations_df = (
        with_verdicts(log_df, rules_df)
        .filter("violation")
        .select("event_id")
        .distinct()
    )
    assert batch_violations_df.count() == sum(expected["violation_count"].to_pylist())


def test_tested_key_becomes_current_only_after_finish_secret(spark):
    passing_steps = [
        ("createSecret", 200, None),
        ("setSecret", None, None),
        ("testSecret", 200, None),
    ]
    stages_df = build_version_history(
        create_rotation_log(spark, *passing_steps)
    ).select("version_id", "stage")
    assert_same_rows(stages_df, [("v1", "current"), ("v2", "pending")])

    log_df = create_rotation_log(
        spark, *passing_steps, ("finishSecret", None, "k1"), ("revoke", 200, "k1")
    )
    assert_same_rows(
        build_version_history(log_df).select("version_id", "stage"),
        [("v1", "retired"), ("v2", "current")],
    )
    assert (
        flag_untested_promotions(log_df).filter("flagged").isEmpty()
        and find_unrevoked_keys(log_df).isEmpty()
    )


def test_rejected_key_stays_pending_and_is_flagged_if_promoted(spark):
    failing_steps = [("createSecret", 200, None), ("testSecret", 401, None)]
    stages_df = build_version_history(
        create_rotation_log(spark, *failing_steps)
    ).select("version_id", "stage")
    assert_same_rows(stages_df, [("v1", "current"), ("v2", "pending")])
    promotions_df = flag_untested_promotions(
        create_rotation_log(spark, *failing_steps, ("finishSecret", None, "k1"))
    )
    assert_same_rows(promotions_df.filter("flagged").select("version_id"), [("v2",)])
