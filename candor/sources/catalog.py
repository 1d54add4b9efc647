"""Catalog management for the corpus: the text landing area, its raw table, and the bronze table."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from candor.functions.literals import to_sql_literal
from candor.functions.text import has_content
from candor.operators.corpus import PARTITION_COLUMNS, extract_review_lines
from candor.operators.ranking import number_rows
from candor.sources.versions import Versions
from candor.storage import Folder

RAW_TABLE = "reviews_raw"
BRONZE_TABLE = "reviews_bronze"
BRONZE_ORDER = ("reviewpolarity", "label", "source")
_BYTE_ORDER_MARK = "\ufeff"


def _location(folder: Folder) -> str:
    return f"LOCATION {to_sql_literal(folder.qualified_path)}"


def _drop_database_keep_files(
    spark: SparkSession, name: str, staging_root: Folder
) -> None:
    """Drop a database and its tables from the catalog without deleting their files.

    The tables created here are external. Any managed tables added elsewhere are first pointed at an
    empty folder, since dropping them would otherwise delete their files.
    """
    if not spark.catalog.databaseExists(name):
        return
    with staging_root.staging() as empty_dir:
        if Folder.from_uri(spark, spark.catalog.getDatabase(name).locationUri).exists():
            for table in spark.catalog.listTables(name):
                if table.tableType == "MANAGED":
                    spark.sql(
                        f"ALTER TABLE {name}.`{table.name}` SET {_location(empty_dir / table.name)}"
                    )
            spark.sql(f"ALTER DATABASE {name} SET {_location(empty_dir)}")
        spark.sql(f"DROP DATABASE {name} CASCADE")


class CorpusCatalog:
    """A database whose table files are stored under a single folder.

    Each `set_up` call creates a new landing area, and each landing area has its own bronze table.
    """

    def __init__(self, folder: Folder, database: str | None = None):
        self.spark = folder.spark
        self.database = (
            database
            or f"reviews_{hashlib.sha256(folder.qualified_path.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.database):
            raise ValueError(f"{self.database!r} is not a valid database name")
        self.raw_name = f"{self.database}.{RAW_TABLE}"
        self.bronze_name = f"{self.database}.{BRONZE_TABLE}"
        self._folder = folder
        self._landings = Versions(folder / "landing")
        self._bronzes = Versions(folder / "bronze")

    @property
    def landing_area(self) -> Folder:
        return self._landings.current()

    def set_up(self, files: DataFrame) -> None:
        """Reinitialize the catalog from these corpus files. Earlier data and tables are no longer visible."""
        self._landings.replace(
            lambda staging_dir: _build_text_writer(files).text(staging_dir.path)
        )
        self.reset_database()
        self.declare_raw_table()
        self.register_partitions()

    def land_more(self, files: DataFrame) -> None:
        """Append files to the landing area. They may not be visible until `register_partitions` has run."""
        _build_text_writer(files).mode("append").text(self.landing_area.path)

    def reset_database(self) -> None:
        """Drop the database and its tables, recreate it, and set it as the current database."""
        _drop_database_keep_files(self.spark, self.database, self._folder)
        self._create_database()
        self.spark.catalog.setCurrentDatabase(self.database)

    def _create_database(self) -> None:
        # External tables need no database folder, so a temporary one leaves nothing for a later drop to delete.
        with self._folder.staging() as database_dir:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} {_location(database_dir)}"
            )

    def declare_raw_table(self) -> None:
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.raw_name}
                (review string, reviewpolarity string, source string, label string)
            USING text
            PARTITIONED BY ({", ".join(PARTITION_COLUMNS)})
            COMMENT 'Landed review text, one row per line'
            {_location(self.landing_area)}
            """)

    def register_partitions(self) -> None:
        """Refresh the raw table to pick up new partitions and new files in existing partitions."""
        self.spark.catalog.recoverPartitions(self.raw_name)
        self.spark.catalog.refreshTable(self.raw_name)

    def raw_reviews(self) -> DataFrame:
        return self.spark.table(self.raw_name).filter(has_content("review"))

    def has_bronze(self) -> bool:
        return (
            bool(self._landings.numbers())
            and self._bronzes.at(self._landings.current_number()).exists()
        )

    def bronze_reviews(self) -> DataFrame:
        """Return the bronze table, building it from the raw table if it does not exist.

        The table is registered only after its files are fully written, so readers never see partial data.
        """
        bronze_dir = self._bronzes.at(self._landings.current_number())
        bronze_dir.publish(
            lambda staging_dir: staging_dir.write(_number_reviews(self.raw_reviews()))
        )
        self._create_database()
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.bronze_name}
                (sno bigint, review string, reviewpolarity string, label string, source string)
            USING parquet
            COMMENT 'Reviews numbered by polarity, label and source'
            {_location(bronze_dir)}
            """)
        return self.spark.table(self.bronze_name)


def _build_text_writer(files: DataFrame) -> DataFrameWriter:
    """Build a partitioned writer. Each task writes one text file per partition, so no shuffle is needed."""
    # Text readers strip a byte order mark at the start of a file; prepending a blank line preserves it.
    review = col("review")
    bom_safe_review = when(
        review.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), review)
    ).otherwise(review)
    review_lines = extract_review_lines(files).select(
        bom_safe_review.alias("review"), *PARTITION_COLUMNS
    )
    # Skip the _SUCCESS marker because the landing area stays open for appends.
    writer = review_lines.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    return writer.partitionBy(*PARTITION_COLUMNS)


def _number_reviews(raw_df: DataFrame) -> DataFrame:
    # The text hash makes numbering deterministic, and the row ID lets heavily duplicated text span partitions.
    keyed_df = raw_df.withColumns(
        {"text_hash": xxhash64("review"), "place": monotonically_increasing_id()}
    )
    return number_rows(keyed_df, [*BRONZE_ORDER, "text_hash", "place"]).rows.select(
        "sno", "review", *BRONZE_ORDER
    )
