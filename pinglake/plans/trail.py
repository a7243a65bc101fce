"""Append-only audit trail of sensitive calls, with a hash chain for integrity verification.

Each *link* in the chain seals the calls for one hour of one delivery. Its ``hour_digest`` hashes those calls, and its
``chain_digest`` hashes that digest with the previous link's, so modifying or deleting a link is detectable.
"""

import hashlib
from collections.abc import Iterator
from datetime import date
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.functions.times import HOUR, period_index
from pinglake.operators.access_audit import select_audit_trail_calls
from pinglake.sources.batches import concat_binary, slice_batches_by_key
from pinglake.sources.files import map_partitions
from pinglake.sources.parquet import save
from pinglake.sources.stored import AppendOnlyTable, KeyedTable
from pinglake.workspace import materialize, scratch_scope

_TRAIL_SCHEMA = """
    event_id BIGINT, ts TIMESTAMP, principal_arn STRING, action STRING, resource STRING, succeeded BOOLEAN,
    event_date DATE"""
_CALL_DIGEST_EXPR = """sha2(concat_ws('|',
    string(event_id), string(unix_micros(ts)), nvl(principal_arn, ''), action, nvl(resource, ''), string(succeeded)
), 256)"""


def trail_table(spark: SparkSession, location: str) -> AppendOnlyTable:
    """Return the audit trail table, partitioned by event date."""
    return AppendOnlyTable(
        spark, location, _TRAIL_SCHEMA, ["event_id"], partition_by="event_date"
    )


def append_to_trail(access_log: DataFrame, location: str) -> None:
    """Append a delivery's sensitive calls to the trail, skipping calls already stored regardless of their age."""
    trail_table(access_log.sparkSession, location).add(
        select_audit_trail_calls(access_log)
    )


def _hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group_key, slices in groupby(
        slice_batches_by_key(batches, "group"), itemgetter(0)
    ):
        digest, count = hashlib.sha256(), 0
        for _, calls in slices:
            digest.update(concat_binary(calls["digest"]))
            count += len(calls)
        yield pa.record_batch(
            {
                "group": [group_key],
                "call_count": [count],
                "hour_digest": [digest.hexdigest()],
            }
        )


def _compute_hourly_digests(trail: DataFrame) -> DataFrame:
    """Hash the calls of each delivery and hour in ``event_id`` order. A missing ``delivery_no`` defaults to 0.

    Individual calls are hashed in parallel. A single SHA-256 cannot be parallelized, so the call digests are then
    streamed through one hash per link, in constant memory.
    """
    delivery_expr = "nvl(delivery_no, 0)" if "delivery_no" in trail.columns else "0"
    group_expr = f"concat({delivery_expr}, ' ', {period_index('ts', HOUR)}) AS group"
    call_digests = trail.selectExpr(
        group_expr, "event_id", f"binary({_CALL_DIGEST_EXPR}) AS digest"
    )
    sorted_digests = (
        call_digests.repartition("group")
        .sortWithinPartitions("group", "event_id")
        .drop("event_id")
    )
    return sorted_digests.mapInArrow(
        _hash_groups, "group STRING, call_count BIGINT, hour_digest STRING"
    ).selectExpr(
        "int(split_part(group, ' ', 1)) AS delivery_no",
        f"timestamp_seconds(bigint(split_part(group, ' ', 2)) * {HOUR}) AS hour_start",
        "call_count",
        "hour_digest",
    )


def seals(
    trail: DataFrame, last_link_no: int = 0, last_chain_digest: str = ""
) -> DataFrame:
    """Build hash chain links for ``trail``, continuing from the given link. Chaining scans only one row per link."""

    def build_chain(rows: Iterator[dict]) -> Iterator[tuple]:
        digest = last_chain_digest
        for link_no, row in enumerate(rows, last_link_no + 1):
            digest = hashlib.sha256((digest + row["hour_digest"]).encode()).hexdigest()
            yield link_no, *row.values(), digest

    hourly_digests = (
        _compute_hourly_digests(trail)
        .repartition(1)
        .sortWithinPartitions("delivery_no", "hour_start")
    )
    return map_partitions(
        hourly_digests,
        build_chain,
        f"link_no BIGINT, {hourly_digests.schema.toDDL()}, chain_digest STRING",
    )


def write_seals(trail: DataFrame, location: str) -> DataFrame:
    """Write and return the trail's seals. Writers of the trail should not have write access to ``location``."""
    return save(seals(trail), location)


def verify_seals(trail: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``status`` of each stored link, plus an ``unsealed`` row for each hour of calls without a link.

    A link is ``broken_chain`` if its digest does not derive from the previous link, ``missing`` if its calls were
    deleted, ``altered`` if they changed, and ``intact`` otherwise. To detect the latest links being deleted together
    with their calls, store the last ``chain_digest`` externally.
    """
    previous_links = links.selectExpr(
        "link_no + 1 AS link_no", "chain_digest AS previous"
    )
    actual = _compute_hourly_digests(trail).withColumnsRenamed(
        {"call_count": "found_calls", "hour_digest": "found_digest"}
    )
    joined = links.join(previous_links, "link_no", "left").join(
        actual, ["delivery_no", "hour_start"], "full"
    )
    return joined.selectExpr(
        "hour_start",
        "link_no",
        "nvl(call_count, 0) AS sealed_calls",
        "nvl(found_calls, 0) AS found_calls",
        """CASE
            WHEN link_no IS NULL THEN 'unsealed'
            WHEN (chain_digest = sha2(concat(IF(link_no = 1, '', previous), hour_digest), 256)) IS NOT TRUE
                THEN 'broken_chain'
            WHEN found_digest IS NULL THEN 'missing'
            WHEN found_digest != hour_digest OR NOT found_calls <=> call_count THEN 'altered'
            ELSE 'intact'
        END AS status""",
    )


class SealedTrail:
    """An audit trail and its hash chain, both append-only. Each call stores the ``delivery_no`` of its link."""

    def __init__(self, spark: SparkSession, trail_location: str, seal_location: str):
        schema = f"{_TRAIL_SCHEMA}, delivery_no INT"
        self.calls = AppendOnlyTable(
            spark, trail_location, schema, ["event_id"], partition_by="event_date"
        )
        self.links = KeyedTable(spark, seal_location, ["link_no"])

    @scratch_scope()
    def add(self, access_log: DataFrame) -> None:
        """Append sensitive calls with a new ``event_id``. They remain unsealed until the next ``seal``."""
        calls = materialize(
            select_audit_trail_calls(access_log).withColumn(
                "delivery_no", F.lit(self.links.next_version())
            )
        )
        min_id, max_id = calls.selectExpr(
            "nvl(min(event_id), 0)", "nvl(max(event_id), 0)"
        ).first()
        existing_calls = self.calls.read().filter(
            F.col("event_id").between(min_id, max_id)
        )
        self.calls.append(calls.join(existing_calls, "event_id", "left_anti"))

    def seal(self, delivery_date: date | None = None) -> None:
        """Append links for unsealed calls, continuing from the last stored link. Sealed calls are not re-read."""
        version = self.links.next_version()
        unsealed = self.calls.read().filter(
            f"delivery_no = {version} OR ({version} = 0 AND delivery_no IS NULL)"
        )
        last_link = None
        if version > 0:
            if unsealed.isEmpty():
                return
            last_link = (
                self.links.changes(version - 1)
                .selectExpr("max(struct(link_no, chain_digest))")
                .first()[0]
            )
        self.links.merge(
            seals(unsealed, *(last_link or ())).withColumn(
                "delivery_date", F.lit(delivery_date).cast("date")
            )
        )

    def extend(self, access_log: DataFrame, delivery_date: date | None = None) -> None:
        """``add`` and ``seal`` one delivery. Idempotent: a rerun is a no-op or completes an interrupted run."""
        self.add(access_log)
        self.seal(delivery_date)

    def verify(self) -> DataFrame:
        """Run ``verify_seals`` on the stored calls and links."""
        return verify_seals(self.calls.read(), self.links.read())
