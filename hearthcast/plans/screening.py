"""Load and validate workbook catalogs, the first step of every workbook job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.operators.catalog import Catalog, load_catalog
from hearthcast.operators.findings import filter_accepted
from hearthcast.operators.joins import null_safe_join, union_all
from hearthcast.operators.workbook_checks import (
    get_first_failure_findings,
    workbook_findings,
    get_workbook_statuses,
)
from hearthcast.sources.scratch import ScratchSpace
from hearthcast.sources.store import TableStore
from hearthcast.sources.workbooks import DecodedFiles, decode_workbooks


@dataclass(frozen=True)
class ValidationResult:
    """Workbook validation results, readable only while the job's scratch directory exists.

    Attributes:
        catalog: The tables of all readable workbooks, including rejected ones.
        statuses: One row per `workbook_id` with `status`, `message` and its file metadata.
        findings: The details of each rejected workbook's first failed check.
    """

    catalog: Catalog
    statuses: DataFrame
    findings: DataFrame

    def accepted_catalog(self) -> Catalog:
        """Return the catalog with its rows filtered to accepted workbooks."""
        return self.catalog.with_rows_of(
            filter_accepted(self.statuses).select("workbook_id")
        )


def validate_sheets(
    sheet_rows: DataFrame, scratch: ScratchSpace, assumptions: Assumptions = DEFAULTS
) -> ValidationResult:
    """Validate workbooks provided as exported sheet rows."""
    catalog = load_catalog(sheet_rows, scratch.keep)
    findings = scratch.keep(_compact_findings(workbook_findings(catalog, assumptions)))
    statuses = get_workbook_statuses(catalog.outlines, findings)
    return ValidationResult(
        catalog, statuses, get_first_failure_findings(findings, statuses)
    )


def find_new_files(
    files: DataFrame, store: TableStore, scratch: ScratchSpace
) -> DataFrame | None:
    """Return the files not yet in the store's `files` table, or None if it already has them all.

    New IDs are computed separately first to avoid shuffling the content of already ingested files.
    """
    if "files" not in store:
        return files
    new_ids = scratch.keep(
        store.not_yet_in("files", files.select("file_id"), "file_id")
    )
    return None if new_ids.isEmpty() else files.join(new_ids, "file_id", "left_semi")


def validate_files(
    files: DataFrame, scratch: ScratchSpace, assumptions: Assumptions = DEFAULTS
) -> ValidationResult:
    """Decode and validate workbook files, using each `file_id` as the `workbook_id`."""
    decoded = DecodedFiles(scratch.keep(decode_workbooks(files)))
    uploads = decoded.files.withColumnRenamed("file_id", "workbook_id")
    unreadable = uploads.filter(F.col("error").isNotNull()).select(
        "workbook_id",
        F.lit("unreadable").alias("check"),
        F.format_string("The file is no XLSX workbook (%s)", "error").alias("message"),
    )
    catalog = load_catalog(scratch.keep(decoded.sheet_rows), scratch.keep)
    all_findings = union_all([workbook_findings(catalog, assumptions), unreadable])
    findings = scratch.keep(_compact_findings(all_findings))
    statuses = scratch.keep(
        null_safe_join(
            uploads.drop("error"),
            get_workbook_statuses(uploads, findings),
            ["workbook_id"],
        )
    )
    return ValidationResult(
        catalog, statuses, get_first_failure_findings(findings, statuses)
    )


def _compact_findings(findings: DataFrame) -> DataFrame:
    """Rebalance to avoid writing small files, since findings are few but spread over many tasks."""
    return findings.hint("rebalance")


def with_file_id(df: DataFrame) -> DataFrame:
    """Rename `workbook_id` or `study_id` to `file_id`, the column name used in outputs."""
    return df.withColumnsRenamed({"workbook_id": "file_id", "study_id": "file_id"})
