"""Data quality reports on agency feeds: missing files, count mismatches, duplicate uploads and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.documents import json_type
from pinglake.functions.keys import extract_agency, is_archive, is_manifest
from pinglake.functions.times import seconds_between, utc_date
from pinglake.operators.skew import lookup_join
from pinglake.operators.validation import (
    MANIFEST_KEY_EXPR,
    get_accepted_archives,
    inspect_objects,
    deduplicate_requests,
)
from pinglake.sources.ping_json import with_fields
from pinglake.workspace import materialize


def pair_manifests(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Report which files exist for each landed or requested feed, plus one row per orphaned manifest."""
    distinct_requests = requests.select(
        "object_key", "requested_at", "request_id", "manifest_key"
    ).distinct()
    archives = listing.filter(is_archive("object_key")).select("object_key")
    feeds = (
        distinct_requests.unionByName(archives, allowMissingColumns=True)
        .groupBy("object_key")
        .agg(
            F.expr(
                "min_by(manifest_key, nvl2(request_id, struct(requested_at, request_id), NULL)) AS manifest_key"
            ),
            F.expr("count(request_id) AS request_count"),
        )
        .withColumn("manifest_key", F.expr(MANIFEST_KEY_EXPR))
    )
    return (
        feeds.join(
            listing.selectExpr("object_key", "true AS has_archive"),
            "object_key",
            "left",
        )
        .join(
            listing.selectExpr("object_key AS manifest_key", "true AS has_manifest"),
            "manifest_key",
            "full",
        )
        .filter(f"object_key IS NOT NULL OR {is_manifest('manifest_key')}")
        .select(
            "object_key", "manifest_key", "has_archive", "has_manifest", "request_count"
        )
        .fillna({"has_archive": False, "has_manifest": False, "request_count": 0})
    )


def find_late_manifests(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Find first requests whose archive exists but whose manifest arrived ``manifest_delay_s`` after the request."""
    first_requests = deduplicate_requests(requests)
    return (
        first_requests.join(listing, "object_key", "left_semi")
        .join(
            listing.selectExpr("object_key AS manifest_key", "modified_at"),
            "manifest_key",
        )
        .filter("modified_at > requested_at")
        .selectExpr(
            *first_requests.columns,
            f"{seconds_between('requested_at', 'modified_at')} AS manifest_delay_s",
        )
    )


def reconcile_counts(objects: DataFrame) -> DataFrame:
    """Compare each accepted, intact archive with the record count and the agency that its manifest declares."""
    accepted = get_accepted_archives(
        inspect_objects(objects, unzip=True, count_records=True)
    ).select("*", "unzipped.*")
    return accepted.filter("file_count IS NOT NULL").selectExpr(
        "object_key",
        "file_count",
        "found_count",
        "record_count AS declared_count",
        """CASE
            WHEN record_count IS NULL THEN 'undeclared'
            WHEN found_count < record_count THEN 'short'
            WHEN found_count > record_count THEN 'surplus'
            ELSE 'match'
        END AS count_status""",
        f"source_agency <=> {extract_agency('object_key')} AS agency_matches",
    )


def find_duplicate_archives(objects: DataFrame) -> DataFrame:
    """Find non-empty archives that duplicate the content of an earlier upload, identified by ``original_key``.

    Content is compared by SHA-256 because MD5 collisions are easy to construct.
    """
    archives = materialize(
        objects.filter(
            f"{is_archive('object_key')} AND octet_length(content) > 0"
        ).selectExpr(
            "object_key",
            "modified_at",
            "CAST(octet_length(content) AS BIGINT) AS size_bytes",
            "md5(content) AS md5",
            "sha2(content, 256) AS sha256",
        )
    )
    hash_groups = archives.groupBy("sha256").agg(
        F.expr("min(struct(modified_at, object_key)).object_key AS original_key"),
        F.expr("count(*) AS copies"),
    )
    return (
        lookup_join(archives, hash_groups.filter("copies > 1"), ["sha256"], "inner")
        .filter("object_key != original_key")
        .select("object_key", "original_key", "size_bytes", "md5", "copies")
    )


def score_agencies(validation_results: DataFrame) -> DataFrame:
    """Return feed counts by route and the most common quarantine reason, per agency and request date."""
    group_keys = ["agency", "request_date"]
    by_reason = (
        validation_results.selectExpr(
            "*",
            f"{extract_agency('object_key')} AS agency",
            f"{utc_date('requested_at')} AS request_date",
        )
        .groupBy(*group_keys, "route", "failure_reason")
        .agg(F.expr("count(*) AS n"), F.expr("sum(size_bytes) AS bytes"))
    )
    return by_reason.groupBy(*group_keys).agg(
        F.expr("sum(n) AS feeds"),
        F.expr("sum(IF(route = 'extract', n, 0)) AS valid_feeds"),
        F.expr("sum(IF(route = 'quarantine', n, 0)) AS quarantined_feeds"),
        F.expr("sum(IF(route = 'fatal', n, 0)) AS fatal_feeds"),
        F.expr("sum(IF(route = 'extract', bytes, 0)) AS valid_bytes"),
        F.expr(
            "min(IF(route = 'quarantine', struct(-n, failure_reason), NULL)).failure_reason AS top_reason"
        ),
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile staged lines, returning the frequency and folder date range per agency, top-level field and JSON type."""
    field_types = with_fields(lines.select("file_key", "line_text")).selectExpr(
        "split_part(file_key, '/', 2) AS agency",
        "split_part(file_key, '/', 3) AS folder_date",
        f"map_entries(transform_values(fields, (name, value) -> {json_type('value')})) AS types",
    )
    # Add a null sentinel entry per line to count each agency's lines in the same pass.
    entries = field_types.selectExpr(
        "agency",
        "folder_date",
        "inline(concat(types, array(struct(string(NULL) AS key, string(NULL) AS value)))) AS (field_name, json_type)",
    )
    counts = entries.groupBy("agency", "field_name", "json_type").agg(
        F.expr("count(*) AS line_count"),
        F.expr("min(folder_date) AS first_date"),
        F.expr("max(folder_date) AS last_date"),
    )
    counts = materialize(counts)
    totals = counts.filter("field_name IS NULL").selectExpr(
        "agency", "line_count AS agency_lines"
    )
    return lookup_join(
        counts.filter("field_name IS NOT NULL"), totals, ["agency"]
    ).selectExpr(
        "agency",
        "field_name",
        "json_type",
        "line_count",
        "line_count / agency_lines AS share",
        "first_date",
        "last_date",
    )
