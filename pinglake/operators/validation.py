"""Feed validation: parse manifests, verify archive checksums and build alerts for failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.documents import (
    as_integer,
    as_object,
    as_string,
    field,
    with_parsed_json,
)
from pinglake.functions.keys import copy_source, is_archive, manifest_key_for
from pinglake.functions.text import literal
from pinglake.session import ensure_min_parallelism
from pinglake.sources.archives import STORAGE_ERROR_CAUSE, inspect_archive
from pinglake.sources.objects import ObjectFolder
from pinglake.workspace import materialize

MAX_MANIFEST_BYTES = 1_048_576

# Terminal ingestion statuses for a feed.
SUCCEEDED = "IngestionSucceeded"
QUARANTINED = "ChecksumFailed"
FAILED = "IngestionFailed"
ALREADY_LOADED = "AlreadyLoaded"

# Subscribers filter on these labels and alert messages.
PIPELINE = "incident-ingest"
QUARANTINE_TAGS = f"status=quarantined&pipeline={PIPELINE}"
_QUARANTINE_SUBJECT = "Incident ingest quarantined"
_QUARANTINE_MESSAGE = (
    "File s3://%s/%s quarantined. Reason: %s. Expected MD5 %s, computed %s."
)
_FAILURE_SUBJECT = "Incident ingest FAILED"
_FAILURE_MESSAGE = "Ingest failed for s3://%s/%s."

# Maps each failure cause to its quarantine reason (None if not quarantined) and a message for the sender.
_FAILURE_CAUSES = {
    "manifest_absent": ("manifest_read_error", "The manifest does not exist"),
    "manifest_too_large": (
        "manifest_read_error",
        f"The manifest has more than {MAX_MANIFEST_BYTES} bytes",
    ),
    "manifest_not_json": (
        "manifest_read_error",
        "The manifest is not one JSON value in UTF-8",
    ),
    "manifest_not_object": (None, "The manifest is JSON, but no object"),
    "manifest_missing_md5_field": (
        "manifest_missing_md5_field",
        "The manifest has no md5 text",
    ),
    "manifest_md5_not_hex": (
        "manifest_md5_not_hex",
        "The manifest's md5 is not 32 hexadecimal digits",
    ),
    "archive_absent": ("object_read_error", "The archive does not exist"),
    "checksum_mismatch": (
        "checksum_mismatch",
        "The archive's MD5 is not the one in its manifest",
    ),
}

MANIFEST_KEY_EXPR = f"nvl(manifest_key, {manifest_key_for('object_key')})"
"""The request's manifest key, defaulting to the archive's sibling manifest."""


def check_manifests(
    objects: DataFrame, *kept: str, max_bytes: int = MAX_MANIFEST_BYTES
) -> DataFrame:
    """Validate each manifest (``object_key``, ``size_bytes``, ``content``) and assign the first matching ``status``.

    The statuses are ``too_large``, ``not_json``, ``not_object``, ``missing_md5``, ``md5_not_hex`` and ``ok``. ``md5``
    is lowercased and set only for ``ok``. ``source_agency`` and ``record_count`` are set if they have the right type.
    Columns listed in ``kept`` are passed through.
    """
    text_expr = f"IF(size_bytes <= {max_bytes}, try_validate_utf8(CAST(content AS STRING)), NULL) AS text"
    decoded = objects.selectExpr(
        "object_key AS manifest_key", "size_bytes", text_expr, *kept
    )
    parsed = with_parsed_json(decoded, "text", "document").selectExpr(
        "*",
        f"translate({as_string(field('document', 'md5'))}, 'ABCDEF', 'abcdef') AS stated",
    )
    status_expr = rf"""CASE
        WHEN size_bytes > {max_bytes} THEN 'too_large'
        WHEN document IS NULL THEN 'not_json'
        WHEN {as_object("document")} IS NULL THEN 'not_object'
        WHEN nvl(stated, '') = '' THEN 'missing_md5'
        WHEN stated NOT RLIKE r'\A[0-9a-f]{{32}}\z' THEN 'md5_not_hex'
        ELSE 'ok'
    END"""
    return parsed.selectExpr("*", f"{status_expr} AS status").selectExpr(
        "manifest_key",
        "size_bytes",
        "status",
        "IF(status = 'ok', stated, NULL) AS md5",
        f"{as_string(field('document', 'sourceAgency'))} AS source_agency",
        f"{as_integer(field('document', 'recordCount'))} AS record_count",
        *kept,
    )


def with_size(objects: DataFrame) -> DataFrame:
    """Add ``size_bytes``, the byte length of each object's ``content``."""
    return objects.selectExpr("*", "bigint(octet_length(content)) AS size_bytes")


def inspect_objects(
    objects: DataFrame, unzip: bool = False, count_records: bool = False
) -> DataFrame:
    """Compute validation metadata in a single scan, so that object contents are never shuffled.

    Returns the ``check_manifests`` columns and ``content_md5`` for each object. With ``unzip``, also adds the
    ``inspect_archive`` result as ``unzipped``.
    """
    metadata_columns = {"content_md5": F.md5("content")}
    if unzip:
        metadata_columns["unzipped"] = inspect_archive(
            F.expr("IF(contains(content, X'504B0506'), content, NULL)"), count_records
        )
    enriched = with_size(
        ensure_min_parallelism(objects.select("object_key", "content"))
    ).withColumns(metadata_columns)
    return materialize(
        check_manifests(enriched, *metadata_columns).withColumnRenamed(
            "manifest_key", "object_key"
        )
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep the earliest request per archive, ordered by timestamp and then ID. Later ones are dropped as duplicates."""
    earliest = F.expr(
        f"min(struct(requested_at, request_id, bucket, {MANIFEST_KEY_EXPR} AS manifest_key)) AS earliest"
    )
    return (
        requests.groupBy("object_key").agg(earliest).select("object_key", "earliest.*")
    )


def build_requests_from_listing(listing: DataFrame, bucket: str) -> DataFrame:
    """Build a request for each archive in a listing, for use when storage events are not recorded."""
    return listing.filter(is_archive("object_key")).selectExpr(
        "xxhash64(object_key) AS request_id",
        "modified_at AS requested_at",
        f"{literal(bucket)} AS bucket",
        "object_key",
        "CAST(NULL AS STRING) AS manifest_key",
    )


def _with_manifests(
    requests: DataFrame, manifests: DataFrame, has_manifest: str
) -> DataFrame:
    manifest_structs = manifests.selectExpr(
        "manifest_key", "struct(status, md5, read_error) AS manifest"
    )
    joined = requests.join(manifest_structs, "manifest_key", "left")
    return joined.selectExpr(
        *requests.columns, f"IF({has_manifest}, manifest, NULL) AS manifest"
    )


def _validate_checksums(
    requests: DataFrame, digests: DataFrame, has_archive: str
) -> DataFrame:
    cause_expr = f"""CASE
        WHEN manifest IS NULL THEN 'manifest_absent'
        WHEN manifest.read_error IS NOT NULL THEN '{STORAGE_ERROR_CAUSE}'
        WHEN manifest.status = 'missing_md5' THEN 'manifest_missing_md5_field'
        WHEN manifest.status != 'ok' THEN concat('manifest_', manifest.status)
        WHEN NOT ({has_archive}) OR nvl(md5, read_error) IS NULL THEN 'archive_absent'
        WHEN read_error IS NOT NULL THEN '{STORAGE_ERROR_CAUSE}'
        WHEN md5 != manifest.md5 THEN 'checksum_mismatch'
    END"""
    reason_cases, detail_cases = (
        " ".join(
            f"WHEN '{cause}' THEN {literal(messages[i])}"
            for cause, messages in _FAILURE_CAUSES.items()
            if messages[i]
        )
        for i in range(2)
    )

    def if_compared_expr(value: str, default: str) -> str:
        return f"CASE WHEN reason IN ('', 'checksum_mismatch') THEN {value} WHEN reason IS NOT NULL THEN {default} END"

    return (
        requests.join(digests, "object_key", "left")
        .selectExpr("*", f"{cause_expr} AS cause")
        .selectExpr("*", f"nvl2(cause, CASE cause {reason_cases} END, '') AS reason")
        .selectExpr(
            *requests.drop("manifest").columns,
            "reason = '' AS checksum_valid",
            f"{if_compared_expr('md5', literal(''))} AS computed_md5",
            f"{if_compared_expr('manifest.md5', literal(''))} AS expected_md5",
            f"{if_compared_expr('size_bytes', '0')} AS size_bytes",
            f"{copy_source('bucket', 'object_key')} AS copy_source",
            "reason AS failure_reason",
            "CASE WHEN reason = '' THEN 'extract' WHEN reason IS NULL THEN 'fatal' ELSE 'quarantine' END AS route",
            "cause",
            f"CASE cause {detail_cases} ELSE nvl(manifest.read_error, read_error) END AS detail",
        )
    )


def validate(
    requests: DataFrame,
    landing: ObjectFolder,
    has_archive: str = "true",
    has_manifest: str = "true",
) -> DataFrame:
    """Validate each request by comparing the archive's MD5 with the checksum in its manifest.

    ``route`` is ``extract`` for a match, ``fatal`` for a non-object JSON manifest or a storage error, and otherwise
    ``quarantine``, with the first matching ``failure_reason``. ``cause`` and ``detail`` describe the failure.
    Digests and size are populated only if both files were read. Each file is read once, however many requests reference
    it, and an archive is read only if its manifest is valid. A file is treated as missing for requests that fail its
    SQL predicate (``has_archive`` or ``has_manifest``).
    """
    requests = requests.withColumn("manifest_key", F.expr(MANIFEST_KEY_EXPR))
    raw_manifests = landing.contents(
        requests.selectExpr("manifest_key AS object_key").distinct(), MAX_MANIFEST_BYTES
    )
    requests = materialize(
        _with_manifests(
            requests, check_manifests(raw_manifests, "read_error"), has_manifest
        )
    )
    archives_to_hash = (
        requests.filter(f"manifest.status = 'ok' AND {has_archive}")
        .select("object_key")
        .distinct()
    )
    return _validate_checksums(requests, landing.digests(archives_to_hash), has_archive)


def validate_inspected(requests: DataFrame, inspected: DataFrame) -> DataFrame:
    """Run the same checks as ``validate`` against the output of ``inspect_objects``."""
    objects = inspected.selectExpr("*", "string(NULL) AS read_error")
    requests = requests.withColumn("manifest_key", F.expr(MANIFEST_KEY_EXPR))
    requests = _with_manifests(
        requests, objects.withColumnRenamed("object_key", "manifest_key"), "true"
    )
    return _validate_checksums(
        requests,
        objects.selectExpr(
            "object_key", "size_bytes", "content_md5 AS md5", "read_error"
        ),
        "true",
    )


def get_accepted_archives(inspected: DataFrame) -> DataFrame:
    """Return ``unzipped`` archives that match their sibling manifest, with its ``source_agency`` and ``record_count``."""
    archives = inspected.filter(is_archive("object_key")).selectExpr(
        "object_key",
        "unzipped",
        f"{manifest_key_for('object_key')} AS manifest_key",
        "content_md5 AS md5",
    )
    manifests = inspected.selectExpr(
        "object_key AS manifest_key", "md5", "source_agency", "record_count"
    )
    return archives.join(manifests, ["manifest_key", "md5"]).drop("manifest_key", "md5")


def dry_run_ingestion(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each request's validation result and ``status`` from ``objects`` alone, without moving or loading data."""
    inspected = inspect_objects(objects, unzip=True)
    status_expr = f"""CASE
        WHEN route = 'quarantine' THEN '{QUARANTINED}'
        WHEN route = 'fatal' OR unzipped.file_count IS NULL THEN '{FAILED}'
        ELSE '{SUCCEEDED}'
    END"""
    results = validate_inspected(requests, inspected)
    results = results.join(
        inspected.select("object_key", "unzipped"), "object_key", "left"
    )
    return results.withColumn("status", F.expr(status_expr)).drop("unzipped")


def build_alerts(outcomes: DataFrame, *kept: str) -> DataFrame:
    """Build a warning alert for each quarantined feed and an error alert for each failed feed.

    Columns listed in ``kept`` are passed through.
    """
    message_args = "bucket, object_key, failure_reason, expected_md5, computed_md5"
    return outcomes.filter(f"status IN ('{QUARANTINED}', '{FAILED}')").selectExpr(
        "object_key",
        f"IF(status = '{FAILED}', 'error', 'warning') AS severity",
        f"IF(status = '{FAILED}', 'fatal', 'quarantine') AS failure_mode",
        f"IF(status = '{FAILED}', '{_FAILURE_SUBJECT}', '{_QUARANTINE_SUBJECT}') AS subject",
        f"""IF(
            status = '{FAILED}',
            format_string('{_FAILURE_MESSAGE}', bucket, object_key),
            format_string('{_QUARANTINE_MESSAGE}', {message_args})
        ) AS message""",
        f"'{PIPELINE}' AS pipeline",
        *kept,
    )
