"""How the ratings of each genre change from month to month."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .profiles import film_genres

# Ratings whose users, genres and months one task tells apart.
TASK_ROWS = 1 << 18


def genre_trends(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings, distinct raters and mean stars of every genre and month in UTC.

    ``ratings`` has valid rows with ``ts`` in Unix seconds.  A rating counts once
    in each genre of its film, however often the catalog lists it.  Months are
    taken from whole days since 1970, so no time zone enters.  Columns: ``month``
    (``YYYY-MM``), ``genre``, ``ratings``, ``raters``, ``mean_rating``.

    All ratings of a user meet in one task, which counts them by genre and month.
    There are as many tasks as keep each one's table of counts small.
    """
    day = F.expr("date_add(date'1970-01-01', cast(ts div 86400 as int))")
    slots = ratings.sparkSession.sparkContext.defaultParallelism
    parts = max(slots, math.ceil(ratings.count() / TASK_ROWS))
    genres = film_genres(catalog).groupBy("item_id").agg(F.collect_list("genre").alias("genres"))
    return (
        ratings.select("item_id", "user_id", "rating", F.substring(day.cast("string"), 1, 7).alias("month"))
        .join(genres, "item_id")
        .repartition(parts, "user_id")
        .select("user_id", "rating", "month", F.explode("genres").alias("genre"))
        .groupBy("month", "genre", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
        .groupBy("month", "genre")
        .agg(
            F.sum("n").alias("ratings"),
            F.count("user_id").alias("raters"),
            (F.sum("total") / F.sum("rated")).alias("mean_rating"),
        )
    )
