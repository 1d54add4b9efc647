"""A versioned review table that supports merging changes and reading earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, expr, greatest, lit, trunc

from candor.cluster import broadcast_if_small, run_concurrently
from candor.functions.months import year_month
from candor.operators import changes as revisions
from candor.sources.tables import SCHEMAS
from candor.sources.versions import COMPACT_EVERY, IncrementalTable, Versions
from candor.storage import Folder


class ReviewTable:
    """Versioned reviews: version 0 is the initial load, and each merge creates the next version."""

    def __init__(self, folder: Folder, compact_every: int = COMPACT_EVERY):
        self.folder = folder
        self._table = IncrementalTable(
            folder, revisions.REVISION_SCHEMA, revisions.apply_revisions, compact_every
        )
        self._set_aside = Versions(folder / "set_aside")
        self._audit = Versions(folder / "audit_trail")

    @property
    def version(self) -> int:
        return self._table.version

    def create(self, reviews: DataFrame) -> None:
        """Write version 0. This is a no-op if the table already exists."""
        self._table.create(revisions.to_initial_revisions(reviews))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the reviews as of `version` (the latest by default), each with its `last_change_id`."""
        return revisions.get_active_reviews(self._table.read(version))

    def replaced(self) -> DataFrame:
        """Return the version 0 rows of reviews that have since been updated or deleted."""
        changed_ids = (
            self._table.increments(1, self.version).select("review_id").distinct()
        )
        return self.read(0).join(
            broadcast_if_small(changed_ids), "review_id", "left_semi"
        )

    def merge(self, changes: DataFrame, version: int | None = None) -> bool:
        """Merge changes as the next version, quarantining those with an unknown change type.

        Late, duplicate and out-of-order changes are handled safely. Pass `version` to make retries
        idempotent: the call returns False if that version already exists.
        """
        version = self.version + 1 if version is None else version
        is_new, _ = run_concurrently(
            self.folder.spark,
            lambda: self._table.add(
                version, revisions.get_latest_revisions(revisions.to_revisions(changes))
            ),
            lambda: self._set_aside.at(version).publish_table(
                changes.filter(~revisions.has_known_change_type())
            ),
        )
        return is_new

    def set_aside(self) -> DataFrame:
        """Return the changes that were quarantined because their change type is unknown."""
        return self._set_aside.read_all(SCHEMAS["review_changes"]).dropDuplicates(
            ["change_id"]
        )

    def compact(self) -> None:
        self._table.compact(self.version)

    def merge_by_month(self, changes: DataFrame) -> None:
        """Create one version for each month of changes after the latest stored month.

        Versions are immutable, so late-arriving changes for a stored month go into the first new version.
        If there is no new month, they get a version of their own.
        """
        incoming, month = revisions.to_revisions(changes), year_month("changed_at")
        applied = self._table.increments(1, self.version)
        last_month = applied.agg(F.max(month)).first()[0] if self.version else None
        if self.version:
            incoming = revisions.filter_newer_revisions(incoming, applied)
        months = sorted(row[0] for row in incoming.select(month).distinct().collect())
        new_months = [
            value for value in months if last_month is None or value > last_month
        ] or months[-1:]
        if new_months:
            versions = range(self.version + 1, self.version + 1 + len(new_months))
            month_position = array_position(
                lit(new_months), greatest(month, lit(new_months[0]))
            )
            versioned = incoming.withColumn(
                "version_no", month_position + (versions.start - 1)
            )
            self._table.add_many(
                versions,
                revisions.get_latest_revisions(versioned, per=["version_no"]),
                "version_no",
            )

    def record_audit(self) -> DataFrame:
        """Write and return one audit record per version, with row counts and changes from the previous version."""
        version_diffs = revisions.diff_versions(
            self._table.read(0), self._table.history("version_no")
        )
        # There is only one row per version at this point, so an unpartitioned window is cheap.
        cumulative_window = Window.orderBy("version_no")
        audit = version_diffs.select(
            "version_no",
            trunc(F.max("changed_at").over(cumulative_window), "month").alias(
                "change_month"
            ),
            F.sum(expr("n_added - n_removed")).over(cumulative_window).alias("n_rows"),
            F.sum("fake_growth").over(cumulative_window).alias("n_fake"),
            "n_added",
            "n_removed",
            "n_changed",
        )
        audit_dir = self._audit.at(self.version)
        audit_dir.publish_table(audit)
        return audit_dir.read(audit.schema)
