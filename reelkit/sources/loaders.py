"""Typed loads of the raw sources, with a quarantine for rows that fail.

Each loader annotates every input row with a rejection ``reason`` (null for a
valid row) in a single narrow pass, so the valid rows and the quarantined rows
come from the same scan.  ``valid`` and ``quarantine`` are views of that one
annotated frame, and ``Load.write`` publishes both in one job, partitioned by
outcome, so a load never reads its input twice.  Every input row lands in
exactly one of the two outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import decimal_or_null, int32_or_null, is_half_star
from . import tables


@dataclass(frozen=True)
class Load:
    """A source split into typed valid rows and quarantined original rows."""

    annotated: DataFrame
    valid_columns: tuple
    quarantine_columns: tuple

    @property
    def valid(self) -> DataFrame:
        return self.annotated.where(F.col("reason").isNull()).select(*self.valid_columns)

    @property
    def quarantine(self) -> DataFrame:
        return self.annotated.where(F.col("reason").isNotNull()).select(
            *self.quarantine_columns, "reason"
        )

    @property
    def by_outcome(self) -> DataFrame:
        """All rows with their ``outcome``, ``valid`` or ``quarantine``.

        The original text columns (``raw_*``) are kept for quarantined rows only.
        """
        rejected = F.col("reason").isNotNull()
        cols = [
            F.when(rejected, F.col(c)).alias(c) if c.startswith("raw_") else F.col(c)
            for c in self.annotated.columns
        ]
        outcome = F.when(rejected, F.lit("quarantine")).otherwise(F.lit("valid"))
        return self.annotated.select(*cols, outcome.alias("outcome"))

    def write(self, out_dir: str) -> None:
        """Publish valid and quarantined rows under ``out_dir`` in one pass.

        The result is one Parquet table partitioned by ``outcome``, replacing any
        previous load there.
        """
        self.by_outcome.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)

    def replace(self, folder: str) -> DataFrame:
        """Replace the load in ``folder``, readable throughout, and return its valid rows."""
        tables.replace_table(self.by_outcome, folder, ("outcome",))
        published = tables.read_replaced(self.annotated.sparkSession, folder, _stored_schema(self))
        return published.where(F.col("outcome") == "valid").select(*self.valid_columns)


def _stored_schema(load: Load) -> T.StructType:
    # A load without rows leaves no file to infer a schema from.
    return T.StructType([*load.annotated.schema, T.StructField("outcome", T.StringType())])


def published_valid(load: Load, out_dir: str) -> DataFrame:
    """Valid rows of a load published with ``Load.write`` under ``out_dir``."""
    table = load.annotated.sparkSession.read.schema(_stored_schema(load)).parquet(out_dir)
    return table.where(F.col("outcome") == "valid").select(*load.valid_columns)


def _reason(*checks) -> F.Column:
    """Join the messages of failed checks; null when every check passed."""
    text = F.concat_ws("; ", *[F.when(bad, F.lit(msg)) for bad, msg in checks])
    return F.when(text != "", text)


def load_film_ratings(raw: DataFrame) -> Load:
    """Keep ratings that are one of the ten half-star values.

    Null, zero, negative, above-five, off-step and NaN ratings are quarantined
    with their original values.  Repeats and films unknown to the catalog are
    kept as they are.
    """
    reason = _reason(
        (F.col("rating").isNull(), "null rating"),
        (F.col("rating").isNotNull() & ~is_half_star("rating"), "rating is not a half-star value"),
    )
    annotated = raw.select("item_id", "user_id", "rating", reason.alias("reason"))
    cols = ("item_id", "user_id", "rating")
    return Load(annotated, cols, cols)


def load_film_list(raw: DataFrame) -> Load:
    """Cast catalog ids to 32-bit integers; quarantine ids that are not integers.

    Titles and genres are carried unchanged, with no trimming.
    """
    item_id = int32_or_null("movie_id")
    annotated = raw.select(
        item_id.alias("item_id"),
        "title",
        "genres",
        F.col("movie_id").alias("raw_movie_id"),
        _reason((item_id.isNull(), "movie_id is not a 32-bit integer")).alias("reason"),
    )
    return Load(
        annotated,
        ("item_id", "title", "genres"),
        (F.col("raw_movie_id").alias("movie_id"), "title", "genres"),
    )


def load_rating_log(raw: DataFrame) -> Load:
    """Cast user ids, film ids and ratings from text; quarantine failures.

    Ids must be optionally signed decimal digits within the 32-bit range and
    ratings plain decimal numbers, each after trimming blanks.  The ``ts``
    text is carried unchanged; late and repeated rows stay.
    """
    user_id = int32_or_null("user_id")
    item_id = int32_or_null("movie_id")
    rating = decimal_or_null("rating")
    annotated = raw.select(
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        rating.alias("rating"),
        "ts",
        F.col("user_id").alias("raw_user_id"),
        F.col("movie_id").alias("raw_movie_id"),
        F.col("rating").alias("raw_rating"),
        _reason(
            (user_id.isNull(), "user_id is not a 32-bit integer"),
            (item_id.isNull(), "movie_id is not a 32-bit integer"),
            (rating.isNull(), "rating is not a plain decimal"),
        ).alias("reason"),
    )
    return Load(
        annotated,
        ("user_id", "item_id", "rating", "ts"),
        (
            F.col("raw_user_id").alias("user_id"),
            F.col("raw_movie_id").alias("movie_id"),
            F.col("raw_rating").alias("rating"),
            "ts",
        ),
    )


def load_reviews(train: DataFrame, test: DataFrame) -> Load:
    """Both review sets in one frame, tagged ``train`` or ``test``.

    Ids and text are carried exactly as read (quote marks, markup and blanks
    stay).  Training rows whose label is not 0 or 1 are quarantined.
    """
    labelled = train.select(
        F.lit("train").alias("source"),
        "id",
        F.col("sentiment").cast("int").alias("sentiment"),
        "review",
        _reason(
            (~F.coalesce(F.col("sentiment").isin(0, 1), F.lit(False)), "label is not 0 or 1")
        ).alias("reason"),
    )
    unlabelled = test.select(
        F.lit("test").alias("source"),
        "id",
        F.lit(None).cast("int").alias("sentiment"),
        "review",
        F.lit(None).cast("string").alias("reason"),
    )
    cols = ("source", "id", "sentiment", "review")
    return Load(labelled.unionByName(unlabelled), cols, cols)
