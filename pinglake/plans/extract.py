"""Standalone extraction of a landing folder, for lakes that curate from staging in a separate job."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.operators.validation import build_requests_from_listing, validate
from pinglake.sources.archives import (
    STORAGE_ERROR_CAUSE,
    extract_archives,
    summarize_extraction,
)
from pinglake.sources.files import Folder
from pinglake.sources.objects import ObjectFolder
from pinglake.sources.parquet import save_attempt
from pinglake.workspace import materialize


def extract_accepted_archives(
    spark: SparkSession, landing: str, staging_root: str
) -> tuple[DataFrame, DataFrame]:
    """Extract every archive that matches its sibling manifest to ``<staging_root>/staging/``.

    Returns two tables, both saved under ``staging_root``: the extraction results, used to read failed archives and
    staged lines, and a report of the prefix and file count of each successfully extracted archive.
    """
    source = ObjectFolder(spark, landing)
    validation_results = materialize(
        validate(
            materialize(build_requests_from_listing(source.listing(), "landing")),
            source,
        )
    )
    extraction = extract_archives(
        source, validation_results.filter("route = 'extract'"), staging_root
    )
    storage_errors = validation_results.filter(
        f"cause = '{STORAGE_ERROR_CAUSE}'"
    ).selectExpr("object_key", "true AS failed", "cause", "detail")
    root = Folder(staging_root)
    extraction = save_attempt(
        extraction.unionByName(storage_errors, allowMissingColumns=True),
        root.child("extractions"),
    )
    return extraction, save_attempt(
        summarize_extraction(extraction), root.child("reports")
    )
