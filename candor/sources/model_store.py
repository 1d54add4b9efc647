"""Registry of deployed classifiers, backed by the `saved_models` and `model_terms` tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from candor.cluster import run_concurrently, create_small_dataframe
from candor.functions.labels import FLAG_THRESHOLD
from candor.operators.scoring import TermModel
from candor.sources.tables import SCHEMAS, read_table, table_path
from candor.sources.versions import Versions
from candor.storage import Folder


@dataclass(frozen=True)
class ModelStore:
    """A model registry in which the highest `model_id` identifies the current model.

    The input tables are read-only. New models and tuned thresholds are saved to `folder`, if provided.
    """

    models: DataFrame
    terms: DataFrame
    folder: Folder | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, folder: Folder | None = None
    ) -> ModelStore:
        """Load the models from the input tables, along with any saved in `folder`."""
        model_dirs = (
            [
                Versions(folder).at(model_id).path
                for model_id in Versions(folder).numbers()
            ]
            if folder
            else []
        )
        models, terms = (
            reduce(
                DataFrame.unionByName,
                [read_table(spark, path, table) for path in (data_dir, *model_dirs)],
            )
            for table in ("saved_models", "model_terms")
        )
        return cls(models, terms, folder)

    def newest(self, count: int) -> list[TermModel]:
        """Return up to `count` models, latest first. Raise `LookupError` if there are none."""
        rows = (
            self.models.orderBy(desc("model_id"))
            .select("model_id", "intercept")
            .take(count)
        )
        if not rows:
            raise LookupError(
                "saved_models is empty, so there is no model to score with"
            )
        return [
            TermModel(
                intercept,
                self.terms.filter(f"model_id = {model_id}L"),
                model_id,
                self._threshold(model_id),
            )
            for model_id, intercept in rows
        ]

    def current(self) -> TermModel:
        return self.newest(1)[0]

    def _thresholds(self, model_id: int) -> Versions:
        return Versions(self.folder / "thresholds" / f"model_{model_id}")

    def _threshold(self, model_id: int) -> float:
        is_tuned = self.folder and self._thresholds(model_id).numbers()
        return (
            self._thresholds(model_id).current().read_note()["threshold"]
            if is_tuned
            else FLAG_THRESHOLD
        )

    def save_threshold(self, model_id: int, threshold: float) -> None:
        """Save a new decision threshold for the model. Posts that score above it are flagged."""
        self._thresholds(model_id).replace(
            lambda staging_dir: staging_dir.write_note(
                model_id=model_id, threshold=threshold
            )
        )

    def save_successor(self, model: TermModel, run_name: str) -> int:
        """Deploy a model under the next `model_id`. Fails if another job used that ID since this store was read."""
        folder = self.folder
        versions = Versions(self.folder)
        model_id = (self.models.agg(F.max("model_id")).first()[0] or 0) + 1
        saved_at = datetime.now(UTC).replace(tzinfo=None)
        model_row = {
            "model_id": model_id,
            "run_name": run_name,
            "saved_at": saved_at,
            "intercept": model.intercept,
        }
        models = create_small_dataframe(
            folder.spark, [model_row], SCHEMAS["saved_models"]
        )
        terms = model.terms.select(
            lit(model_id).cast("bigint").alias("model_id"), "term", "idf", "coefficient"
        )

        def write_tables(staging_dir: Folder) -> None:
            run_concurrently(
                folder.spark,
                lambda: models.write.parquet(
                    table_path(staging_dir.path, "saved_models")
                ),
                lambda: terms.write.parquet(
                    table_path(staging_dir.path, "model_terms")
                ),
            )

        if not versions.at(model_id).publish(write_tables):
            raise FileExistsError(f"another job has just saved model {model_id}")
        if model.threshold != FLAG_THRESHOLD:
            self.save_threshold(model_id, model.threshold)
        return model_id
