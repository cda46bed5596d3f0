"""Word count, positional inverted index and word reports over the ``text_lines`` table.

``text_lines`` holds ``file_path, byte_offset, line`` as a line reader returns them.  A word is
a maximal run of characters other than ASCII space and tab; its position is its piece number
in the line, counted from 0 before empty pieces are dropped; its document is the file's base
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import phrases
from tessera.operators import text as ops
from tessera.runtime import cut_lineage, fresh_path
from tessera.sources.tables import read_table
from tessera.sources.text_files import read_kv_text, write_kv_text


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tokenize(read_table(spark, folder, "text_lines"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept token: ``file_path, byte_offset, doc, pos, word``."""
    return _tokens(spark, folder).select(
        "file_path", "byte_offset", "doc", F.col("pos").cast("int").alias("pos"), "word"
    )


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """``word, n``: how often each word occurs over all lines, repeats included."""
    return ops.word_count(_tokens(spark, folder))


def top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """``rank, word, n``: the 100 most frequent words with exact counts."""
    return ops.top_words(_tokens(spark, folder), n)


def inverted_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """``word, n_postings, postings``: the positional inverted index of the corpus."""
    return ops.inverted_index(_tokens(spark, folder))


def word_postings_long(spark: SparkSession, folder: str) -> DataFrame:
    """``word, doc, pos``: one row per distinct posting, the index's stored long form."""
    return ops.postings_long(_tokens(spark, folder)).select(
        "word", "doc", F.col("pos").cast("int").alias("pos")
    )


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """``n_words, n_tokens``: estimated distinct words and the exact number of tokens."""
    return ops.approx_distinct_words(_tokens(spark, folder))


def approx_top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """``word, est_count``: the most frequent words with bounded-error counts."""
    return ops.approx_top_words(_tokens(spark, folder), n)


def document_keywords_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """``file_path, position, word, tf, df, score``: each file's most telling words by TF-IDF."""
    return ops.keywords(read_table(spark, folder, "text_lines"), n)


def kv_text_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the word count as ``word<TAB>n`` text to a new folder and read it back.

    ``out`` must not exist; by default a fresh folder under the shared checkpoint folder is
    used.  Returns ``key, value`` as read back from every part file.
    """
    target = out or fresh_path(spark, "word-count-text")
    write_kv_text(word_count_job(spark, folder), target, "word", "n")
    return read_kv_text(spark, target, "bigint")


# Tokens as defined above, in DuckDB: pieces of the line split at runs of space/tab, numbered
# from 0, empty pieces dropped afterwards.
TOKENS_SQL = """
WITH pieces AS (
    SELECT file_path, byte_offset, regexp_replace(file_path, '^.*/', '') AS doc,
           string_split_regex(line, '[ \t]+') AS parts
    FROM text_lines
), numbered AS (
    SELECT file_path, byte_offset, doc, unnest(parts) AS word,
           generate_subscripts(parts, 1) - 1 AS pos
    FROM pieces
)
SELECT file_path, byte_offset, doc, CAST(pos AS INTEGER) AS pos, word
FROM numbered WHERE word <> ''
"""

LINE_TOKENS_SQL = TOKENS_SQL

WORD_COUNT_SQL = f"""
WITH tokens AS ({TOKENS_SQL})
SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH counts AS ({WORD_COUNT_SQL})
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 100
"""

INVERTED_INDEX_SQL = f"""
WITH tokens AS ({TOKENS_SQL}),
postings AS (SELECT DISTINCT word, doc, pos FROM tokens)
SELECT word, count(*)::BIGINT AS n_postings,
       string_agg(doc || ':' || CAST(pos AS VARCHAR), ', ' ORDER BY doc, pos) AS postings
FROM postings GROUP BY word
"""

POSTINGS_LONG_SQL = f"""
WITH tokens AS ({TOKENS_SQL})
SELECT DISTINCT word, doc, pos FROM tokens
"""

WORD_COUNT_AS_KV_SQL = f"""
WITH counts AS ({WORD_COUNT_SQL})
SELECT word AS key, n AS value FROM counts
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH tf AS (SELECT file_path, word, count(*)::BIGINT AS tf FROM ({TOKENS_SQL}) GROUP BY file_path, word),
df AS (SELECT word, count(*)::BIGINT AS df FROM tf GROUP BY word),
s AS (SELECT file_path, word, tf, df,
             round(tf * ln(((SELECT count(DISTINCT file_path) FROM tf) + 1.0)::DOUBLE / (df + 1)), 9) AS score
      FROM tf JOIN df USING (word))
SELECT file_path, position::INTEGER AS position, word, tf, df, score FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS position FROM s)
WHERE position <= 10
"""


def phrase_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """``phrase, file_path, n_books, n_hits``: the files in which each book's title occurs, and how often."""
    titles = cut_lineage(phrases.phrases(read_table(spark, folder, "books"), "book_name"))
    hits = phrases.occurrences(read_table(spark, folder, "text_lines"), titles)
    return hits.join(titles, "phrase").select("phrase", "file_path", F.col("n_titles").alias("n_books"), "n_hits")


_WORDS_SQL = "regexp_extract_all(translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')"

PHRASE_SEARCH_SQL = f"""
WITH p AS (SELECT w, count(*)::BIGINT AS n_books FROM (SELECT {_WORDS_SQL.format("book_name")} AS w FROM books) WHERE len(w) > 0 GROUP BY w),
l AS (SELECT file_path, {_WORDS_SQL.format("line")} AS w FROM text_lines),
s AS (SELECT file_path, w, unnest(generate_series(1, len(w))) AS i FROM l)
SELECT array_to_string(p.w, ' ') AS phrase, file_path, n_books, count(*)::BIGINT AS n_hits
FROM s JOIN p ON p.w[1] = s.w[i] AND s.w[i:i + len(p.w) - 1] = p.w GROUP BY ALL
"""
