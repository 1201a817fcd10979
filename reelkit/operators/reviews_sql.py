"""The review-text results stated in DuckDB SQL, for checking the Spark jobs.

Each constant is a complete query over the raw ``review_train`` and
``review_test`` tables; the stop list is the same token list the Spark code
uses.
"""

from ..functions.text import ENTITY_PATTERN, MARKUP_PATTERN, stop_tokens

_STOPS = ", ".join(f"'{w}'" for w in stop_tokens())

_REVIEWS = """
  SELECT 'train' AS source, id, review FROM review_train
  UNION ALL
  SELECT 'test' AS source, id, review FROM review_test
"""

_VISIBLE = f"""
  SELECT source, id,
         regexp_replace(regexp_replace(review, '{MARKUP_PATTERN}', '', 'g'),
                        '{ENTITY_PATTERN}', ' ', 'g') AS text
  FROM ({_REVIEWS})
"""

_TOKENS = f"""
  SELECT source, id,
         coalesce(list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x)),
                  CAST([] AS VARCHAR[])) AS tokens
  FROM ({_VISIBLE})
"""

_WORDS = f"""
  SELECT source, id, list_filter(tokens, lambda x: NOT list_contains([{_STOPS}], x)) AS tokens
  FROM ({_TOKENS})
"""

_TRAIN_TERMS = f"""
  SELECT row_id, term FROM (
    SELECT row_id, unnest(tokens) AS term FROM (
      SELECT row_number() OVER () AS row_id, tokens FROM ({_WORDS}) WHERE source = 'train'))
  WHERE length(term) >= 2
"""

_VOCABULARY = f"""
  SELECT term, occurrences,
         CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS "column"
  FROM (SELECT term, count(*) AS occurrences FROM ({_TRAIN_TERMS})
        GROUP BY term ORDER BY occurrences DESC, term ASC LIMIT 5000)
"""

# Every review with its markup removed.
VISIBLE_TEXT_SQL = _VISIBLE

# Lower-cased ASCII-letter words of every review.
REVIEW_TOKENS_SQL = _TOKENS

# Review words without stop words.
REVIEW_WORDS_SQL = _WORDS

# Stop-word-free words joined by single spaces.
CLEAN_TEXT_SQL = f"SELECT source, id, array_to_string(tokens, ' ') AS text FROM ({_WORDS})"

# The 5,000 most frequent training terms with their column positions.
VOCABULARY_SQL = _VOCABULARY

# Occurrences and containing-review counts of every training term.
TERM_TOTALS_SQL = f"""
  SELECT term, count(*) AS occurrences, count(DISTINCT row_id) AS reviews
  FROM ({_TRAIN_TERMS}) GROUP BY term
"""

# Counts of vocabulary terms per review row.
TERM_COUNTS_SQL = f"""
  WITH rows AS (SELECT row_number() OVER () AS row_id, source, id, tokens FROM ({_WORDS})),
  terms AS (SELECT row_id, source, id, unnest(tokens) AS term FROM rows)
  SELECT source, id, term, count(*) AS count
  FROM terms WHERE term IN (SELECT term FROM ({_VOCABULARY}))
  GROUP BY row_id, source, id, term
"""
