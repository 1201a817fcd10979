"""Declared schemas for every source the jobs read.

Schemas are declared rather than inferred: inference costs an extra pass over
the input, and a type guessed from a sample can change from one load to the
next.  Text-form sources (the CSV catalog and rating log) are declared as all
strings so that malformed values can be quarantined instead of failing a cast.
"""

from pyspark.sql import types as T

# Item metadata, JSON lines.  ext_id stays text so leading zeros survive.
FILM_META = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("directed_by", T.StringType()),
        T.StructField("starring", T.StringType()),
        T.StructField("date_added", T.StringType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("ext_id", T.StringType()),
    ]
)

# Star ratings, JSON lines.
FILM_RATINGS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

# Tag dictionary, JSON lines.
TAG_NAMES = T.StructType(
    [
        T.StructField("tag_id", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)

# Item-to-tag bridge with the number of times a tag was attached, JSON lines.
TAG_LINKS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("tag_id", T.LongType()),
        T.StructField("num", T.LongType()),
    ]
)

# Item catalog, CSV with header, every column text before casting.
FILM_LIST = T.StructType(
    [
        T.StructField("movie_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

# Rating log, CSV with header, every column text before casting.
RATING_LOG = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("ts", T.StringType()),
    ]
)

# Labelled reviews, tab-separated with quoting off.
REVIEW_TRAIN = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("sentiment", T.IntegerType()),
        T.StructField("review", T.StringType()),
    ]
)

# Unlabelled reviews, tab-separated with quoting off.
REVIEW_TEST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("review", T.StringType()),
    ]
)

BY_TABLE = {
    "film_meta": FILM_META,
    "film_ratings": FILM_RATINGS,
    "tag_names": TAG_NAMES,
    "tag_links": TAG_LINKS,
    "film_list": FILM_LIST,
    "rating_log": RATING_LOG,
    "review_train": REVIEW_TRAIN,
    "review_test": REVIEW_TEST,
}
