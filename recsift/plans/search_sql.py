"""Reference SQL (DuckDB) for the batch searches and filtered counts.

Every accepted request is paired with every record, so zero-score records
fill short hit lists naturally; filters are evaluated per pair. That is
only sensible at test scale, which is what this SQL is for.
"""

from .education_sql import VOCABULARY_TOP_TERMS_SQL, index_ctes
from .financial_sql import CLEAN_NEWS, SEARCH_REQUEST_VALIDATION_SQL
from .healthcare_sql import CLEAN_STAYS, HEALTHCARE_TEXT, STAYS, TOKENS

_BIGRAMS = "t || list_transform(range(1, greatest(len(t), 1)), lambda i: t[i] || ' ' || t[i + 1])"


def accepted_requests(domain: str, max_k: int) -> str:
    return (
        f"(SELECT *, coalesce(top_k, 3) AS k FROM search_requests WHERE domain = '{domain}' AND query_text IS NOT NULL "
        f"AND coalesce(top_k, 3) BETWEEN 1 AND {max_k})"
    )


def regex_filter(pattern: str, column: str) -> str:
    return f"({pattern} IS NULL OR {pattern} = '' OR coalesce(regexp_matches({column}, {pattern}, 'i'), false))"


def search_sql(records: str, key: str, cap: int, domain: str, max_k: int, fields: str, fit_keys: str | None = None,
               filters: str = "true") -> str:
    """Top-k cosine hits of the accepted ``domain`` requests over ``records``
    (a query with ``key``, ``text`` and the shown fields). ``fit_keys``
    restricts the fit corpus; ``filters`` is a predicate over ``r`` (request)
    and ``d`` (record)."""
    fit = f"SELECT * FROM docs WHERE {key} IN ({fit_keys})" if fit_keys else "SELECT * FROM docs"
    return f"""
WITH recs AS ({records}),
docs AS (SELECT {key}, {TOKENS.format('text')} AS t FROM recs),
counts AS (SELECT {key}, term, count(*) AS c FROM (SELECT {key}, unnest({_BIGRAMS}) AS term FROM docs) GROUP BY ALL),
fitdocs AS ({fit}),
fitcounts AS (SELECT * FROM counts WHERE {key} IN (SELECT {key} FROM fitdocs)),
n AS (SELECT count(*) AS n FROM fitdocs),
vocab AS (SELECT term, ln((1 + any_value(n)) / (1 + count(*))) + 1 AS idf FROM fitcounts, n GROUP BY term ORDER BY sum(c) DESC, term LIMIT {cap}),
w AS (SELECT {key}, term, c * idf AS w FROM counts JOIN vocab USING (term)),
post AS (SELECT {key}, term, w / sqrt(sum(w * w) OVER (PARTITION BY {key})) AS weight FROM w),
reqs AS {accepted_requests(domain, max_k)},
qterms AS (SELECT request_id, unnest({_BIGRAMS}) AS term FROM (SELECT request_id, {TOKENS.format('query_text')} AS t FROM reqs)),
qw0 AS (SELECT request_id, term, count(*) * any_value(idf) AS w FROM qterms JOIN vocab USING (term) GROUP BY request_id, term),
qw AS (SELECT request_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY request_id)) AS qweight FROM qw0),
pos AS (SELECT request_id, {key}, sum(weight * qweight) AS sim FROM post JOIN qw USING (term) GROUP BY request_id, {key}),
pairs AS (
  SELECT r.request_id, r.k, d.{key}, coalesce(round_even(p.sim * 1000000, 0) / 1000000, 0.0) AS similarity
  FROM reqs r CROSS JOIN recs d LEFT JOIN pos p ON p.request_id = r.request_id AND p.{key} = d.{key}
  WHERE {filters}),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, {key}) AS INTEGER) AS rank FROM pairs)
SELECT ranked.request_id, ranked.rank, ranked.{key}, ranked.similarity, {fields}
FROM ranked JOIN recs USING ({key}) WHERE rank <= k
"""


HEALTHCARE_FILTERS = " AND ".join(
    regex_filter(f"r.{p}", f"d.{c}") for p, c in (("condition", "medical_condition"), ("doctor", "doctor"), ("hospital", "hospital"))
)

CLEAN_STAY_TEXT = f"SELECT *, {HEALTHCARE_TEXT} AS text FROM {CLEAN_STAYS}"
HEALTHCARE_TRAIN_KEYS = f"""
SELECT admission_id FROM (
  SELECT admission_id, row_number() OVER (ORDER BY md5('42:' || CAST(admission_id AS VARCHAR)), admission_id) AS r,
    count(*) OVER () AS n FROM {STAYS})
WHERE r > (n + 4) // 5
"""

HEALTHCARE_SEARCH_BATCH_SQL = search_sql(
    CLEAN_STAY_TEXT, "admission_id", 5000, "healthcare", 10,
    "recs.name, recs.medical_condition, recs.doctor, recs.hospital, recs.billing_amount, recs.test_results",
    fit_keys=HEALTHCARE_TRAIN_KEYS, filters=HEALTHCARE_FILTERS,
)

FINANCIAL_SEARCH_BATCH_SQL = search_sql(
    f"SELECT *, market_text AS text FROM {CLEAN_NEWS}", "news_id", 5000, "financial", 10,
    "recs.date, recs.headline, recs.market_event, recs.sector, recs.sentiment, recs.impact_level, recs.related_company",
)

_FALLBACK = f"SELECT *, concat_ws(' ', name, medical_condition, doctor, hospital, medication, test_results) AS text FROM {STAYS}"
_KERNEL_PAGE = search_sql(_FALLBACK, "admission_id", 20000, "healthcare_kernel", 20,
                          "recs.name, recs.medical_condition, recs.doctor, recs.hospital")
HEALTHCARE_KERNEL_SEARCH_BATCH_SQL = f"""
SELECT request_id, rank, admission_id, similarity AS score, 'cosine' AS metric, name, medical_condition, doctor, hospital
FROM ({_KERNEL_PAGE})
"""

_EDU_FILTERS = " AND ".join(
    [
        regex_filter("coalesce(nullif(r.sector, ''), r.program)", "d.sector"),
        regex_filter("coalesce(nullif(r.region, ''), r.institution)", "d.region"),
        regex_filter("r.status", "d.status"),
        "(r.year IS NULL OR r.year = '' OR d.year = r.year)",
    ]
)

FILTERED_ROW_COUNT_SQL = f"""
SELECT r.request_id, count(d.admission_id)::BIGINT AS n_matching
FROM {accepted_requests('healthcare', 10)} r LEFT JOIN {CLEAN_STAYS} d ON {HEALTHCARE_FILTERS}
GROUP BY r.request_id
UNION ALL
SELECT r.request_id, count(d.record_id)::BIGINT
FROM {accepted_requests('education', 10)} r LEFT JOIN policies d ON {_EDU_FILTERS}
GROUP BY r.request_id
"""

REQUEST_OUTCOME_PROFILE_SQL = f"""
SELECT domain, coalesce(reason, 'accepted') AS outcome, count(*)::BIGINT AS n_requests,
  sum(CASE WHEN status = 'accepted' THEN least(k, coalesce(n_matching, CASE domain
    WHEN 'financial' THEN (SELECT count(DISTINCT news_id) FROM news_events)
    WHEN 'healthcare_kernel' THEN (SELECT count(DISTINCT admission_id) FROM admissions)
    ELSE (SELECT count(*) FROM policy_vectors) END)) ELSE 0 END)::BIGINT AS n_hits
FROM ({SEARCH_REQUEST_VALIDATION_SQL}) LEFT JOIN ({FILTERED_ROW_COUNT_SQL}) USING (request_id)
WHERE domain IN ('healthcare', 'education', 'financial', 'education_kernel', 'healthcare_kernel')
GROUP BY ALL
"""


def _vocabulary(docs: str, cap: int) -> str:
    return f"(WITH {index_ctes(docs, cap)} SELECT term FROM vocab)"


QUERY_VOCABULARY_COVERAGE_SQL = f"""
WITH known AS (
  SELECT 'healthcare' AS domain, term FROM {_vocabulary(f"SELECT admission_id AS record_id, text FROM ({CLEAN_STAY_TEXT})", 5000)}
  UNION ALL SELECT 'education', term FROM ({VOCABULARY_TOP_TERMS_SQL})
  UNION ALL SELECT 'financial', term FROM {_vocabulary(f"SELECT news_id AS record_id, market_text AS text FROM {CLEAN_NEWS}", 5000)}
  UNION ALL SELECT 'healthcare_kernel', term FROM {_vocabulary(f"SELECT admission_id AS record_id, text FROM ({_FALLBACK})", 20000)}
  UNION ALL SELECT 'education_kernel', term FROM kernel_terms),
requests AS (SELECT request_id, domain, {TOKENS.format('query_text')} AS t FROM search_requests
  WHERE domain IN ('healthcare', 'education', 'financial', 'education_kernel', 'healthcare_kernel')),
found AS (SELECT request_id, count(*) AS n FROM (SELECT request_id, domain, unnest(t) AS term FROM requests) JOIN known USING (domain, term) GROUP BY ALL)
SELECT request_id, domain, len(t)::BIGINT AS n_tokens, coalesce(n, 0)::BIGINT AS n_known,
  CASE WHEN len(t) > 0 THEN coalesce(n, 0) / len(t) END AS coverage
FROM requests LEFT JOIN found USING (request_id)
"""
