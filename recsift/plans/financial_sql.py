"""Reference SQL (DuckDB) for the financial and cross-domain queries, over
the raw tables registered as views under their own names."""

from .healthcare_sql import STAYS, TOKENS, histogram_sql, parse_number

NEWS = "(SELECT DISTINCT ON (news_id) * FROM news_events ORDER BY news_id)"

MARKET_TEXT = (
    "coalesce(headline, '') || ' ' || coalesce(market_event, '') || ' ' || coalesce(sector, '') || ' ' || coalesce(sentiment, '')"
)

CLEAN_NEWS = f"""(
  SELECT news_id, date, coalesce(headline, '') AS headline, market_event,
    {parse_number('index_change_percent')} AS index_change_percent, {parse_number('trading_volume')} AS trading_volume,
    sector, sentiment, impact_level, related_company, {MARKET_TEXT} AS market_text
  FROM {NEWS}
)"""

FINANCIAL_CLEAN_RECORDS_SQL = f"SELECT * FROM {CLEAN_NEWS}"
FINANCIAL_MARKET_TEXT_SQL = f"SELECT news_id, market_text FROM {CLEAN_NEWS}"

NEWS_DISTRIBUTIONS_SQL = (
    f"SELECT 'index_change_percent' AS measure, * FROM ({histogram_sql(f'SELECT index_change_percent AS v FROM {CLEAN_NEWS}', 30)}) "
    f"UNION ALL SELECT 'trading_volume', * FROM ({histogram_sql(f'SELECT trading_volume AS v FROM {CLEAN_NEWS}', 30)})"
)

KERNEL_DENSITY_CURVE_SQL = f"""
WITH v AS (SELECT index_change_percent AS v FROM {CLEAN_NEWS} WHERE index_change_percent IS NOT NULL),
st AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT range::INTEGER AS point_no, lo + range * (hi - lo) / 199 AS x FROM st, range(200) WHERE st.h > 0)
SELECT point_no, x, avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS density,
  avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) * any_value(n) * (any_value(hi) - any_value(lo)) / 30 AS scaled
FROM g, v, st GROUP BY point_no, x
"""

_BIGRAMS = "t || list_transform(range(1, greatest(len(t), 1)), lambda i: t[i] || ' ' || t[i + 1])"

FINANCIAL_PREPARE_INDEX_SQL = f"""
WITH docs AS (SELECT news_id, {TOKENS.format('market_text')} AS t FROM {CLEAN_NEWS}),
terms AS (SELECT news_id, unnest({_BIGRAMS}) AS term FROM docs),
counts AS (SELECT news_id, term, count(*) AS c FROM terms GROUP BY ALL),
n AS (SELECT count(*) AS n FROM docs),
vocab AS (SELECT term, ln((1 + any_value(n)) / (1 + count(*))) + 1 AS idf FROM counts, n GROUP BY term ORDER BY sum(c) DESC, term LIMIT 5000),
w AS (SELECT news_id, term, c * idf AS w FROM counts JOIN vocab USING (term))
SELECT news_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY news_id)) AS weight FROM w
"""

PARSE_NUMERIC_TEXT_SQL = f"""
SELECT 'billing_amount' AS source, admission_id AS id, billing_amount AS raw, {parse_number('billing_amount')} AS value FROM {STAYS}
UNION ALL SELECT 'funding_million_usd', record_id, funding_million_usd, {parse_number('funding_million_usd')} FROM policies
UNION ALL SELECT 'impact_score', record_id, impact_score, {parse_number('impact_score')} FROM policies
UNION ALL SELECT 'index_change_percent', news_id, index_change_percent, {parse_number('index_change_percent')} FROM {NEWS}
UNION ALL SELECT 'trading_volume', news_id, trading_volume, {parse_number('trading_volume')} FROM {NEWS}
"""

ROUND_TWO_PLACES_SQL = f"""
SELECT source, id, value,
  CASE WHEN source = 'impact_score' THEN round_even(value * 1000, 0) / 1000 ELSE round_even(value * 100, 0) / 100 END AS rounded
FROM ({PARSE_NUMERIC_TEXT_SQL}) WHERE source IN ('billing_amount', 'funding_million_usd', 'impact_score') AND value IS NOT NULL
"""


def _profile(table: str, columns: list[str]) -> str:
    nulls = " + ".join(f"count_if({c} IS NULL)" for c in columns)
    return (
        f"SELECT '{table}' AS table_name, count(*)::BIGINT AS n_rows, {len(columns)}::BIGINT AS n_columns, "
        f"({nulls})::BIGINT AS null_cells, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT AS duplicate_rows "
        f"FROM {table}"
    )


TABLE_PROFILE_SQL = " UNION ALL ".join(
    [
        _profile("policies", ["record_id", "policy_id", "title", "sector", "region", "year", "target_group", "status",
                              "funding_million_usd", "impact_score", "stakeholders", "summary", "goals", "full_text"]),
        _profile("admissions", ["admission_id", "name", "age", "gender", "blood_type", "medical_condition", "date_of_admission",
                                "doctor", "hospital", "insurance_provider", "billing_amount", "room_number", "admission_type",
                                "discharge_date", "medication", "test_results"]),
        _profile("news_events", ["news_id", "date", "headline", "market_event", "index_change_percent", "trading_volume", "sector",
                                 "sentiment", "impact_level", "related_company", "category", "source", "received_at"]),
    ]
)

NEWS_SECTOR_COUNTS_STREAM_SQL = f"SELECT sector, count(*)::BIGINT AS items FROM {NEWS} WHERE sector IS NOT NULL GROUP BY sector"

SEARCH_REQUEST_VALIDATION_SQL = """
SELECT request_id, domain, coalesce(top_k, 3)::BIGINT AS k,
  CASE WHEN query_text IS NULL OR coalesce(top_k, 3) < 1
         OR coalesce(top_k, 3) > CASE WHEN domain IN ('education_kernel', 'healthcare_kernel') THEN 20 ELSE 10 END
       THEN 'rejected' ELSE 'accepted' END AS status,
  CASE WHEN query_text IS NULL THEN 'missing_query'
       WHEN coalesce(top_k, 3) < 1 OR coalesce(top_k, 3) > CASE WHEN domain IN ('education_kernel', 'healthcare_kernel') THEN 20 ELSE 10 END
       THEN 'bad_k' END AS reason
FROM search_requests
"""
