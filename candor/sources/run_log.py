"""Experiment tracking: the parameters, metrics and model of each training run."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, when

from candor.cluster import run_concurrently, create_small_dataframe
from candor.functions.sampling import TEST, TRAIN
from candor.operators.classifier import UNREGULARIZED, Classifier, Settings, TrainingSet
from candor.operators.evaluation import ConfusionMatrix, evaluate_splits
from candor.storage import Folder

METRICS_SCHEMA = (
    "run_id string, run_name string, params map<string, string>, recorded_at timestamp_ntz, "
    "metric string, value double, n_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint"
)
SPLIT_METRICS = {TRAIN: "training_f1", TEST: "test_f1"}
VALIDATION_METRIC = "validation_f1"


@dataclass(frozen=True)
class Run:
    """A run identified by a hash of its name and parameters, so a restarted job can skip completed runs."""

    name: str
    params: Mapping[str, Any]

    @classmethod
    def of(
        cls, name: str, training: TrainingSet, settings: Settings, **extra_params: Any
    ) -> Run:
        featurizer = training.featurizer
        feature_params = {
            "n_terms": len(featurizer.vocabulary.terms),
            "categories": ",".join(
                featurizer.categories.n_values if featurizer.categories else ()
            ),
            "data": training.fingerprint,
        }
        return cls(name, asdict(settings) | feature_params | extra_params)

    @property
    def run_id(self) -> str:
        return hashlib.sha256(
            json.dumps([self.name, self.params], sort_keys=True).encode()
        ).hexdigest()[:32]


class RunLog:
    """An append-only log with one subfolder per run, containing its `metrics` table and `model`."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def has(self, run: Run) -> bool:
        return (self._folder / run.run_id).exists()

    def record(
        self,
        run: Run,
        scores: Mapping[str, ConfusionMatrix],
        classifier: Classifier | None = None,
    ) -> None:
        """Log a run atomically, with one row per metric. This is a no-op if the run is already logged."""
        spark = self._folder.spark
        metadata = {
            "run_id": run.run_id,
            "run_name": run.name,
            "params": {name: str(value) for name, value in run.params.items()},
            "recorded_at": datetime.now(UTC).replace(tzinfo=None),
        }
        records = [
            metadata
            | score._asdict()
            | {"metric": metric, "value": score.weighted_f1, "n_rows": score.n_rows}
            for metric, score in scores.items()
        ]

        def write_run(staging_dir: Folder) -> None:
            run_concurrently(
                spark,
                lambda: (staging_dir / "metrics").write(
                    create_small_dataframe(spark, records, METRICS_SCHEMA).coalesce(1)
                ),
                lambda: classifier.save(staging_dir / "model") if classifier else None,
            )

        (self._folder / run.run_id).publish(write_run)

    def train(
        self,
        name: str,
        training: TrainingSet,
        settings: Settings = UNREGULARIZED,
        validation: ConfusionMatrix | None = None,
        **extra_params: Any,
    ) -> tuple[Run, Classifier]:
        """Fit a classifier, evaluate it on both splits and log the run, or load the model if the run exists.

        `validation` is the validation score used to select these settings, if any.
        """
        run = Run.of(name, training, settings, **extra_params)
        if self.has(run):
            return run, self.load_model(run.run_id)
        classifier = training.fit(settings)
        split_scores = evaluate_splits(
            classifier.score_vectors(training.vectors), settings.threshold
        )
        scores = {SPLIT_METRICS[split]: score for split, score in split_scores.items()}
        self.record(
            run,
            scores | ({VALIDATION_METRIC: validation} if validation else {}),
            classifier,
        )
        return run, classifier

    def model_run_ids(self) -> list[str]:
        """Return the IDs of runs logged by `train`, in descending order of test or validation F1 (whichever is lower).

        Runs may use different holdout sets, so this order is only an approximate ranking of the models.
        """
        held_out_f1 = when(
            col("metric").isin(SPLIT_METRICS[TEST], VALIDATION_METRIC), col("value")
        )
        has_model = bool_or(col("metric") == SPLIT_METRICS[TRAIN]).alias("has_model")
        runs = (
            self.metrics()
            .groupBy("run_id")
            .agg(F.min(held_out_f1).alias("score"), has_model)
            .filter("has_model")
        )
        return [row.run_id for row in runs.orderBy(desc("score"), "run_id").collect()]

    def load_model(self, run_id: str) -> Classifier:
        return Classifier.load(self._folder / run_id / "model")

    def metrics(self, *runs: Run) -> DataFrame:
        """Return the logged metrics for the given runs, or for all runs if none are given."""
        spark = self._folder.spark
        run_ids = sorted({run.run_id for run in runs}) or self._folder.names()
        paths = [(self._folder / run_id / "metrics").path for run_id in run_ids]
        return (
            spark.read.schema(METRICS_SCHEMA).parquet(*paths)
            if paths
            else create_small_dataframe(spark, [], METRICS_SCHEMA)
        )

    def scores(self, run: Run) -> dict[str, ConfusionMatrix]:
        return {
            row.metric: ConfusionMatrix(row.tp, row.fp, row.fn, row.tn, row.value)
            for row in self.metrics(run).collect()
        }
