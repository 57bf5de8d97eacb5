"""Reference SQL (DuckDB) for the education queries, over the raw tables
registered as views under their own names."""

from .healthcare_sql import TOKENS, WS, histogram_sql, parse_number, title_case

_e = "coalesce({}, '')".format
NON_WS_RUN = f"[^{WS[1:-1]}]+"


def word_count(x: str) -> str:
    return f"len(regexp_extract_all(coalesce({x}, ''), '{NON_WS_RUN}'))::BIGINT"


def funding_category(x: str) -> str:
    return (
        f"(CASE WHEN {x} >= 0 AND {x} <= 1 THEN 'Low' WHEN {x} > 1 AND {x} <= 5 THEN 'Medium' "
        f"WHEN {x} > 5 AND {x} <= 20 THEN 'High' WHEN {x} > 20 AND {x} <= 100 THEN 'Very High' END)"
    )


def impact_category(x: str) -> str:
    return (
        f"(CASE WHEN {x} >= 0 AND {x} <= 0.3 THEN 'Low Impact' WHEN {x} > 0.3 AND {x} <= 0.5 THEN 'Medium Impact' "
        f"WHEN {x} > 0.5 AND {x} <= 0.7 THEN 'High Impact' WHEN {x} > 0.7 AND {x} <= 1 THEN 'Very High Impact' END)"
    )


def policy_text(pid, title, sector, region, year, target, status, funding, impact, stake, summary, goals, full) -> str:
    parts = [
        ("Policy ID: ", pid), (". Title: ", title), (". Sector: ", sector), (". Region: ", region), (". Year: ", year),
        (". Target Group: ", target), (". Status: ", status), (". Funding: $", funding), ("M USD. Impact Score: ", impact),
        (". Stakeholders: ", stake), (". Summary: ", summary), (". Goals: ", goals), (". Full Description: ", full),
    ]
    return "lower(" + " || ".join(f"'{label}' || coalesce({v}, '')" for label, v in parts) + ")"


_year = parse_number("year")
CLEAN_POLICIES = f"""(
  SELECT *, summary_word_count + goals_word_count + fulltext_word_count AS total_text_length,
    {funding_category('funding_million_usd')} AS funding_category, {impact_category('impact_score')} AS impact_category,
    {policy_text('policy_id', 'title', 'sector', 'region', 'year::VARCHAR', 'target_group', 'status',
                 'funding_million_usd::VARCHAR', 'impact_score::VARCHAR', 'stakeholders', 'summary', 'goals', 'full_text')} AS text_for_nlp
  FROM (
    SELECT record_id, {_e('policy_id')} AS policy_id, {title_case(_e('title'))} AS title, {title_case(_e('sector'))} AS sector,
      {title_case(_e('region'))} AS region,
      CASE WHEN {_year} = floor({_year}) AND abs({_year}) < 9e15 THEN {_year}::BIGINT END AS year,
      {title_case(_e('target_group'))} AS target_group, {title_case(_e('status'))} AS status,
      round_even({parse_number('funding_million_usd')} * 100, 0) / 100 AS funding_million_usd,
      round_even({parse_number('impact_score')} * 1000, 0) / 1000 AS impact_score,
      {title_case(_e('stakeholders'))} AS stakeholders, {_e('summary')} AS summary, {_e('goals')} AS goals,
      {_e('full_text')} AS full_text,
      {word_count('summary')} AS summary_word_count, {word_count('goals')} AS goals_word_count,
      {word_count('full_text')} AS fulltext_word_count
    FROM policies
  )
)"""

EDUCATION_CLEAN_RECORDS_SQL = f"""
SELECT record_id, policy_id, title, sector, region, year, target_group, status, funding_million_usd, impact_score,
  stakeholders, funding_category, impact_category, summary_word_count, goals_word_count, fulltext_word_count,
  total_text_length, text_for_nlp FROM {CLEAN_POLICIES}
"""

RAW_POLICY_TEXT = policy_text(
    "policy_id", "title", "sector", "region", "year", "target_group", "status", "funding_million_usd",
    "impact_score", "stakeholders", "summary", "goals", "full_text",
)

EDUCATION_POLICY_TEXT_SQL = f"SELECT record_id, coalesce(policy_id, '') AS policy_id, {RAW_POLICY_TEXT} AS text_for_nlp FROM policies"

FUNDING_IMPACT_CATEGORIES_SQL = f"""
SELECT record_id, funding_million_usd, funding_category, impact_score, impact_category FROM {CLEAN_POLICIES}
"""

POLICY_WORD_COUNTS_SQL = f"""
SELECT record_id, summary_word_count, goals_word_count, fulltext_word_count, total_text_length FROM {CLEAN_POLICIES}
"""

YEAR_FILTER_SQL = "SELECT record_id, year FROM policies WHERE year = '2020'"

FIRST_RECORD_PER_POLICY_SQL = """
SELECT policy_id, record_id, n_records, title, sector, year, summary FROM (
  SELECT *, count(*) OVER (PARTITION BY policy_id)::BIGINT AS n_records,
    row_number() OVER (PARTITION BY policy_id ORDER BY record_id) AS rn
  FROM policies WHERE policy_id IS NOT NULL)
WHERE rn = 1
"""

CATEGORY_TOP3_SQL = """
WITH long AS (
  SELECT 'sector' AS column_name, sector AS value FROM policies UNION ALL
  SELECT 'status', status FROM policies UNION ALL SELECT 'region', region FROM policies),
c AS (SELECT column_name, value, count(*)::BIGINT AS count FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, rank, value, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank FROM c)
WHERE rank <= 3
"""

NUMERIC_PROFILE_SQL = f"""
WITH c AS {CLEAN_POLICIES}
SELECT 'year' AS column_name, count(year)::BIGINT AS n, avg(year) AS mean, stddev_samp(year) AS stddev FROM c UNION ALL
SELECT 'funding_million_usd', count(funding_million_usd), avg(funding_million_usd), stddev_samp(funding_million_usd) FROM c UNION ALL
SELECT 'impact_score', count(impact_score), avg(impact_score), stddev_samp(impact_score) FROM c
"""

FUNDING_HISTOGRAM_SQL = histogram_sql(f"SELECT funding_million_usd AS v FROM {CLEAN_POLICIES}", 20)

SINGLETON_STRATA_SQL = f"""
SELECT record_id, sector, status, stratum_size,
  CASE WHEN stratum_size >= 2 THEN 'valid' ELSE 'remainder' END AS side
FROM (SELECT record_id, sector, status, count(*) OVER (PARTITION BY sector, status)::BIGINT AS stratum_size FROM {CLEAN_POLICIES})
"""

_BIGRAMS = "t || list_transform(range(1, greatest(len(t), 1)), lambda i: t[i] || ' ' || t[i + 1])"

TERM_COUNTS_SQL = f"""
WITH docs AS (SELECT record_id, {TOKENS.format('full_text')} AS t FROM policies WHERE full_text IS NOT NULL),
terms AS (SELECT record_id, unnest({_BIGRAMS}) AS term FROM docs)
SELECT record_id, term, count(*)::BIGINT AS count FROM terms GROUP BY ALL
"""


def index_ctes(docs: str, cap: int) -> str:
    """CTEs ``docs, counts, n, vocab, post`` of a TF-IDF index fitted and applied on
    ``docs`` (a query of ``record_id, text``)."""
    return f"""
docs AS (SELECT record_id, {TOKENS.format('text')} AS t FROM ({docs})),
terms AS (SELECT record_id, unnest({_BIGRAMS}) AS term FROM docs),
counts AS (SELECT record_id, term, count(*) AS c FROM terms GROUP BY ALL),
n AS (SELECT count(*) AS n FROM docs),
stats AS (SELECT term, sum(c)::BIGINT AS cf, count(*)::BIGINT AS df FROM counts GROUP BY term),
top AS (SELECT * FROM stats ORDER BY cf DESC, term LIMIT {cap}),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS term_id, cf, df,
          ln((1 + (SELECT n FROM n)) / (1 + df)) + 1 AS idf FROM top),
w AS (SELECT record_id, term, c * idf AS w FROM counts JOIN vocab USING (term)),
post AS (SELECT record_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY record_id)) AS weight FROM w)"""


_CLEAN_DOCS = f"SELECT record_id, text_for_nlp AS text FROM {CLEAN_POLICIES}"

VOCABULARY_TOP_TERMS_SQL = f"WITH {index_ctes(_CLEAN_DOCS, 5000)} SELECT term, term_id, cf, df, idf FROM vocab"
TFIDF_POSTINGS_SQL = f"WITH {index_ctes(_CLEAN_DOCS, 5000)} SELECT record_id, term, weight FROM post"
INDEX_DENSITY_SQL = f"""WITH {index_ctes(_CLEAN_DOCS, 5000)}
SELECT (SELECT n FROM n)::BIGINT AS n_rows, (SELECT count(*) FROM vocab)::BIGINT AS n_terms, (SELECT count(*) FROM post)::BIGINT AS nnz,
  CASE WHEN (SELECT n FROM n) * (SELECT count(*) FROM vocab) > 0
       THEN 100.0 * (SELECT count(*) FROM post) / ((SELECT n FROM n) * (SELECT count(*) FROM vocab)) END AS density_pct
"""
INDEX_TOP_TERMS_SQL = f"""WITH {index_ctes(_CLEAN_DOCS, 5000)}
SELECT CAST(row_number() OVER (ORDER BY round(total_weight, 6) DESC, term) AS INTEGER) AS rank, term, total_weight FROM (
  SELECT term, sum(weight) AS total_weight FROM post GROUP BY term ORDER BY round(total_weight, 6) DESC, term LIMIT 20)
"""
TERM_CLOUD_WEIGHTS_SQL = f"""WITH {index_ctes(_CLEAN_DOCS, 5000)}
SELECT CAST(row_number() OVER (ORDER BY round(total_weight, 6) DESC, term) AS INTEGER) AS rank, term,
  total_weight / max(total_weight) OVER () AS relative FROM (
  SELECT term, sum(weight) AS total_weight FROM post GROUP BY term ORDER BY round(total_weight, 6) DESC, term LIMIT 200)
"""
COSINE_SCORES_ALL_ROWS_SQL = f"""WITH {index_ctes(_CLEAN_DOCS, 5000)},
qt AS (SELECT {TOKENS.format("'policy to support rural education with free materials'")} AS t),
qterms AS (SELECT unnest({_BIGRAMS}) AS term FROM qt),
qw0 AS (SELECT term, count(*) * any_value(idf) AS w FROM qterms JOIN vocab USING (term) GROUP BY term),
qw AS (SELECT term, w / sqrt(sum(w * w) OVER ()) AS qweight FROM qw0)
SELECT d.record_id, coalesce(s.sim, 0.0) AS similarity FROM docs d
LEFT JOIN (SELECT record_id, sum(weight * qweight) AS sim FROM post JOIN qw USING (term) GROUP BY record_id) s USING (record_id)
"""

_FALLBACK_DOCS = "SELECT record_id, concat_ws(' ', title, summary, goals, sector, region) AS text FROM policies"
EDUCATION_KERNEL_FALLBACK_INDEX_SQL = f"WITH {index_ctes(_FALLBACK_DOCS, 25000)} SELECT record_id, term, weight FROM post"

FIDELITY_KERNEL_SCORES_SQL = """
WITH q AS (SELECT [1.0, 0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS x),
zs AS (SELECT range AS z FROM range(256)),
theta AS (
  SELECT v.record_id, zs.z,
    (SELECT 2 * sum(v.vector[i + 1] * ((zs.z >> i) & 1)) + 2 * sum((pi() - v.vector[i + 1]) * ((zs.z >> i) & 1))
       * (sum(pi() - v.vector[i + 1]) - sum((pi() - v.vector[i + 1]) * ((zs.z >> i) & 1))) FROM range(8) r(i)) AS tx,
    (SELECT 2 * sum(q.x[i + 1] * ((zs.z >> i) & 1)) + 2 * sum((pi() - q.x[i + 1]) * ((zs.z >> i) & 1))
       * (sum(pi() - q.x[i + 1]) - sum((pi() - q.x[i + 1]) * ((zs.z >> i) & 1))) FROM range(8) r(i)) AS tq
  FROM policy_vectors v, zs, q)
SELECT record_id, avg(cos(tq - tx)) ^ 2 + avg(sin(tq - tx)) ^ 2 AS score FROM theta GROUP BY record_id
"""

_KERNEL_REQUESTS = """(SELECT *, coalesce(top_k, 3) AS k FROM search_requests WHERE domain = 'education_kernel'
  AND query_text IS NOT NULL AND coalesce(top_k, 3) BETWEEN 1 AND 20)"""

_VECTOR_CTES = f"""
reqs AS {_KERNEL_REQUESTS},
d AS (SELECT count(*) AS d FROM kernel_terms),
qtok AS (SELECT request_id, unnest(regexp_extract_all(lower(query_text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM reqs),
qraw AS (SELECT request_id, term_id, count(*) * any_value(idf) AS w FROM qtok JOIN kernel_terms USING (term) GROUP BY request_id, term_id),
qnorm AS (SELECT request_id, sqrt(sum(w * w)) AS nq FROM qraw GROUP BY request_id),
qx AS (
  SELECT r.request_id, i.range AS i, coalesce(q.w / nullif(n.nq, 0), 0.0) AS x
  FROM reqs r CROSS JOIN range((SELECT d FROM d)) i
  LEFT JOIN qraw q ON q.request_id = r.request_id AND q.term_id = i.range
  LEFT JOIN qnorm n ON n.request_id = r.request_id),
vx AS (SELECT record_id, i, vector[i + 1] AS x FROM (SELECT record_id, vector, unnest(range(len(vector))) AS i FROM policy_vectors))"""


def _theta(table: str, key: str) -> str:
    return f"""(SELECT {key}, z.range AS z,
    2 * sum(x * ((z.range >> i) & 1)) + 2 * sum((pi() - x) * ((z.range >> i) & 1))
      * (sum(pi() - x) - sum((pi() - x) * ((z.range >> i) & 1))) AS theta
  FROM {table} CROSS JOIN range(CAST(pow(2, (SELECT d FROM d)) AS BIGINT)) z GROUP BY {key}, z.range)"""


EDUCATION_KERNEL_SEARCH_BATCH_SQL = f"""
WITH {_VECTOR_CTES},
tq AS {_theta('qx', 'request_id')},
tx AS {_theta('vx', 'record_id')},
k AS (SELECT tq.request_id, tx.record_id, avg(cos(tq.theta - tx.theta)) ^ 2 + avg(sin(tq.theta - tx.theta)) ^ 2 AS kval
      FROM tq JOIN tx ON tq.z = tx.z GROUP BY tq.request_id, tx.record_id),
scored AS (SELECT request_id, record_id, round_even(kval * 1000000, 0) / 1000000 AS score FROM k),
ranked AS (SELECT s.*, r.k, CAST(row_number() OVER (PARTITION BY s.request_id ORDER BY s.score DESC, s.record_id) AS INTEGER) AS rank
           FROM scored s JOIN reqs r USING (request_id)),
firsts AS (SELECT policy_id, title, sector, year, summary FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY record_id) AS rn FROM policies WHERE policy_id IS NOT NULL) WHERE rn = 1)
SELECT ranked.request_id, ranked.rank, ranked.record_id, v.policy_id, ranked.score, 'kernel' AS metric,
  CASE WHEN f.policy_id IS NULL THEN 'Unknown' ELSE f.title END AS title, f.sector, f.year, f.summary
FROM ranked JOIN policy_vectors v USING (record_id) LEFT JOIN firsts f ON f.policy_id = v.policy_id
WHERE ranked.rank <= ranked.k
"""

DENSE_VECTOR_SEARCH_BATCH_SQL = f"""
WITH {_VECTOR_CTES},
dots AS (SELECT q.request_id, v.record_id, sum(q.x * v.x) AS dot FROM qx q JOIN vx v USING (i) GROUP BY q.request_id, v.record_id),
nq AS (SELECT request_id, sqrt(sum(x * x)) AS n FROM qx GROUP BY request_id),
nv AS (SELECT record_id, sqrt(sum(x * x)) AS n FROM vx GROUP BY record_id),
scored AS (
  SELECT request_id, record_id,
    round_even(CASE WHEN nq.n > 0 AND nv.n > 0 THEN dot / (nq.n * nv.n) ELSE 0.0 END * 1000000, 0) / 1000000 AS score
  FROM dots JOIN nq USING (request_id) JOIN nv USING (record_id)),
ranked AS (SELECT s.*, r.k, CAST(row_number() OVER (PARTITION BY s.request_id ORDER BY s.score DESC, s.record_id) AS INTEGER) AS rank
           FROM scored s JOIN reqs r USING (request_id))
SELECT ranked.request_id, ranked.rank, ranked.record_id, ranked.score, p.title, p.summary
FROM ranked LEFT JOIN policies p USING (record_id) WHERE ranked.rank <= ranked.k
"""
