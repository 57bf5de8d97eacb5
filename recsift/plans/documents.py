"""Text search over the shared ``documents`` corpus.

The index is fitted and applied on the text of every document (5,000 terms,
unigrams and bigrams); queries are scored by cosine similarity and the top
hits kept, with zero-score documents filling short lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.indexing import build_index
from ..operators.search import top_k_search
from ..sources.tables import read_table
from .common import load_or_build, saved_folder

DEMO_QUERY = "rewh orantion hehely"


def build_documents_index(spark: SparkSession, tables_dir: str, max_terms: int = 5000):
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return build_index(docs, "doc_id", "text", max_terms=max_terms)


def documents_index(spark: SparkSession, tables_dir: str):
    """The saved documents index, built and saved when missing."""
    root = saved_folder(spark, tables_dir, "documents_index")
    return load_or_build(spark, root, "doc_id", lambda: build_documents_index(spark, tables_dir), "documents")


def search_documents(index, queries: DataFrame, k: int) -> DataFrame:
    """``(request_id, rank, doc_id, similarity)`` for a table of ``(request_id, query_text)``."""
    reqs = queries.withColumn("k", F.lit(k).cast("long"))
    return top_k_search(index.records, index.postings, index.vocabulary, reqs, "doc_id", k_max=k, vectors=index.vectors)


def document_top10_search(spark: SparkSession, tables_dir: str, query: str = DEMO_QUERY, k: int = 10) -> DataFrame:
    """The ``k`` documents most similar to one text query."""
    index = documents_index(spark, tables_dir)
    q = spark.createDataFrame([(0, query)], "request_id long, query_text string")
    hits = search_documents(index, q, k)
    return hits.select("rank", "doc_id", "similarity").orderBy("rank")


def benchmark_batch_search(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Every benchmark text as a query against the documents index, top ``k`` each."""
    index = documents_index(spark, tables_dir)
    bench = read_table(spark, tables_dir, "benchmark").select(
        F.col("item_id").alias("request_id"), F.col("text").alias("query_text")
    )
    hits = search_documents(index, bench, k)
    return hits.select(F.col("request_id").alias("item_id"), "rank", "doc_id", "similarity")


# Reference SQL (DuckDB) for the single-query search: the same TF-IDF rules
# written out as plain relational steps over the documents table.
DOCUMENT_TOP10_SEARCH_SQL = r"""
WITH tok AS (
  SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}') AS t FROM documents
), terms AS (
  SELECT doc_id, unnest(t || list_transform(range(1, greatest(len(t), 1)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok
), counts AS (
  SELECT doc_id, term, count(*) AS c FROM terms GROUP BY ALL
), n AS (SELECT count(*) AS n FROM documents
), stats AS (
  SELECT term, sum(c) AS cf, count(*) AS df FROM counts GROUP BY term
), vocab AS (
  SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf FROM stats, n ORDER BY cf DESC, term LIMIT 5000
), w AS (
  SELECT doc_id, term, c * idf AS w FROM counts JOIN vocab USING (term)
), post AS (
  SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM w
), qt AS (
  SELECT regexp_extract_all(lower('rewh orantion hehely'), '[\p{L}\p{N}_]{2,}') AS t
), qterms AS (
  SELECT unnest(t || list_transform(range(1, greatest(len(t), 1)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM qt
), qw0 AS (
  SELECT term, count(*) * idf AS w FROM qterms JOIN vocab USING (term) GROUP BY term, idf
), qw AS (
  SELECT term, w / sqrt(sum(w * w) OVER ()) AS qweight FROM qw0
), sims AS (
  SELECT d.doc_id, coalesce(round_even(s.sim * 1000000, 0) / 1000000, 0.0) AS similarity
  FROM documents d LEFT JOIN (SELECT doc_id, sum(weight * qweight) AS sim FROM post JOIN qw USING (term) GROUP BY doc_id) s USING (doc_id)
)
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, doc_id) AS INTEGER) AS rank, doc_id, similarity
FROM sims ORDER BY similarity DESC, doc_id LIMIT 10
"""

# Reference SQL (DuckDB) for the batch search: every benchmark text against
# every document, top 3 per text, zero scores filling.
BENCHMARK_BATCH_SEARCH_SQL = r"""
WITH tok AS (
  SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}') AS t FROM documents
), terms AS (
  SELECT doc_id, unnest(t || list_transform(range(1, greatest(len(t), 1)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok
), counts AS (SELECT doc_id, term, count(*) AS c FROM terms GROUP BY ALL
), n AS (SELECT count(*) AS n FROM documents
), stats AS (SELECT term, sum(c) AS cf, count(*) AS df FROM counts GROUP BY term
), vocab AS (SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf FROM stats, n ORDER BY cf DESC, term LIMIT 5000
), w AS (SELECT doc_id, term, c * idf AS w FROM counts JOIN vocab USING (term)
), post AS (SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM w
), qt AS (SELECT item_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}') AS t FROM benchmark
), qterms AS (
  SELECT item_id, unnest(t || list_transform(range(1, greatest(len(t), 1)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM qt
), qw0 AS (SELECT item_id, term, count(*) * any_value(idf) AS w FROM qterms JOIN vocab USING (term) GROUP BY item_id, term
), qw AS (SELECT item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS qweight FROM qw0
), pos AS (SELECT item_id, doc_id, sum(weight * qweight) AS sim FROM post JOIN qw USING (term) GROUP BY item_id, doc_id
), allpairs AS (
  SELECT b.item_id, d.doc_id, coalesce(round_even(p.sim * 1000000, 0) / 1000000, 0.0) AS similarity
  FROM benchmark b CROSS JOIN documents d LEFT JOIN pos p ON p.item_id = b.item_id AND p.doc_id = d.doc_id
)
SELECT item_id, rank, doc_id, similarity FROM (
  SELECT item_id, doc_id, similarity,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, doc_id) AS INTEGER) AS rank FROM allpairs)
WHERE rank <= 3
"""
