"""Shared loaders that read and prepare the input tables for jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from candor.cluster import repartition_if_small
from candor.functions.labels import is_labelled
from candor.operators.feed import deduplicate_posts, label_posts
from candor.operators.lexicon import Lexicon
from candor.operators.scoring import TermModel
from candor.sources.model_store import ModelStore
from candor.sources.tables import read_table
from candor.storage import Folder, materialize


@dataclass(frozen=True)
class Inputs:
    """Loader for job inputs. Reviews and posts include only their key, their text and any requested columns.

    Models promoted, refitted or tuned in `work_dir` are available alongside those in the input tables.
    """

    spark: SparkSession
    data_dir: str
    work_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.table("stop_words"), self.table("lemmas"))

    @cached_property
    def model_store(self) -> ModelStore:
        folder = (
            Folder(self.spark, str(self.work_dir)) / "models" if self.work_dir else None
        )
        return ModelStore.read(self.spark, self.data_dir, folder)

    @cached_property
    def model(self) -> TermModel:
        """The current serving model, cached on first access."""
        return self.model_store.current()

    def reviews(self, *columns: Column | str) -> DataFrame:
        return repartition_if_small(self.table("reviews"), "review_id").select(
            "review_id", "review", *columns
        )

    def labelled_reviews(self, *columns: Column | str) -> DataFrame:
        """Return the reviews whose `label` is exactly `fake` or `real`."""
        return self.reviews("label", *columns).filter(is_labelled())

    def posts(self, *columns: Column | str) -> DataFrame:
        """Return the deduplicated feed posts."""
        return deduplicate_posts(
            self.table("review_feed").select("post_id", "review", *columns)
        )

    def labelled_posts(self, *columns: Column | str) -> DataFrame:
        """Return the posts labelled by moderators, each with its latest `label`."""
        return label_posts(self.posts(*columns), self.table("feed_labels"))

    def score(self, posts: DataFrame) -> DataFrame:
        """Score posts with the current model, replacing the text column with `p_fake`."""
        return self.model.score(posts, self.lexicon)

    def deliveries(self, *columns: Column | str) -> DataFrame:
        """Return the feed including duplicates. If the output omits the text, deduplicating after scoring is cheaper."""
        return repartition_if_small(
            self.table("review_feed").select("post_id", "review", *columns)
        )

    def scored_posts(self, *columns: Column | str) -> DataFrame:
        """Return the deduplicated posts with `p_fake` in place of the text column."""
        return deduplicate_posts(self.score(self.deliveries(*columns)))

    def stored_bags(self, documents: DataFrame) -> DataFrame:
        """Replace the text column with `terms` and materialize the result, for jobs that scan it repeatedly."""
        return materialize(self.lexicon.term_bags(documents))
