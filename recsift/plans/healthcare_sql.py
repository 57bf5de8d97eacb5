"""Reference SQL (DuckDB) for the healthcare queries, over the raw tables
registered as views under their own names. The tests compare each query
with its statement here.

The fragments spell out the cleaning rules a second time, independently of
the Spark expressions: Unicode white space, strict decimal numbers, rint
rounding, strict ISO dates and run-wise title case.
"""

# Unicode white space as an RE2 character class.
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def parse_number(x: str) -> str:
    t = strip_ws(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL}') AND NOT isinf(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def title_case(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
    )


def parse_day(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{ISO_DAY}') THEN TRY_CAST({x} AS TIMESTAMP) END)"


def age_band(x: str) -> str:
    return (
        f"(CASE WHEN {x} > 0 AND {x} <= 20 THEN '0-20' WHEN {x} > 20 AND {x} <= 40 THEN '21-40' "
        f"WHEN {x} > 40 AND {x} <= 60 THEN '41-60' WHEN {x} > 60 AND {x} <= 80 THEN '61-80' "
        f"WHEN {x} > 80 AND {x} <= 200 THEN '81+' END)"
    )


STAYS = "(SELECT DISTINCT ON (admission_id) * FROM admissions ORDER BY admission_id)"

_e = "coalesce({}, '')".format
CLEAN_STAYS = f"""(
  SELECT *, floor((epoch_us(discharge_date) - epoch_us(date_of_admission)) / 86400000000)::BIGINT AS length_of_stay
  FROM (
    SELECT admission_id, {title_case(_e('name'))} AS name, age, {_e('gender')} AS gender, {_e('blood_type')} AS blood_type,
      {_e('medical_condition')} AS medical_condition, {parse_day('date_of_admission')} AS date_of_admission,
      {_e('doctor')} AS doctor, {strip_ws("regexp_replace(" + _e('hospital') + ", ',+$', '')")} AS hospital,
      {_e('insurance_provider')} AS insurance_provider,
      round_even({parse_number('billing_amount')} * 100, 0) / 100 AS billing_amount, room_number,
      {_e('admission_type')} AS admission_type, {parse_day('discharge_date')} AS discharge_date,
      {_e('medication')} AS medication,
      {title_case("CASE WHEN lower(coalesce(test_results, '')) = 'abnormal sample data' THEN 'abnormal' ELSE lower(coalesce(test_results, '')) END")} AS test_results
    FROM {STAYS}
  )
)"""

HEALTHCARE_TEXT = (
    "lower('Patient ' || name || ', Age ' || coalesce(age::VARCHAR, '') || ', Gender ' || gender || ', Blood Type ' || blood_type"
    " || ', Condition: ' || medical_condition || '. Doctor: ' || doctor || '. Hospital: ' || hospital"
    " || '. Insurance: ' || insurance_provider || '. Room Number: ' || coalesce(room_number::VARCHAR, '')"
    " || '. Admission Type: ' || admission_type || '. Medication: ' || medication || '. Test Results: ' || test_results"
    " || '. Length of Stay: ' || coalesce(length_of_stay::VARCHAR, ''))"
)

HEALTHCARE_CLEAN_RECORDS_SQL = f"""
SELECT admission_id, name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital,
  insurance_provider, billing_amount, room_number, admission_type, discharge_date, medication, test_results,
  length_of_stay, {HEALTHCARE_TEXT} AS text_for_nlp
FROM {CLEAN_STAYS}
"""

TITLE_CASE_NAMES_SQL = f"SELECT admission_id, name, {title_case('name')} AS name_title FROM admissions WHERE name IS NOT NULL"

CLEAN_HOSPITAL_NAMES_SQL = f"""
SELECT {strip_ws("regexp_replace(hospital, ',+$', '')")} AS hospital, count(*) AS stays
FROM {STAYS} WHERE hospital IS NOT NULL GROUP BY 1
"""

NORMALIZE_TEST_RESULTS_SQL = f"""
SELECT test_results, count(*) AS stays FROM {CLEAN_STAYS} GROUP BY 1
"""

LENGTH_OF_STAY_SQL = f"""
SELECT admission_id, date_of_admission AS admitted, discharge_date AS discharged, length_of_stay FROM {CLEAN_STAYS}
"""

HEALTHCARE_DOCUMENT_TEXT_SQL = f"SELECT admission_id, {HEALTHCARE_TEXT} AS text_for_nlp FROM {CLEAN_STAYS}"

AGE_BANDS_SQL = f"SELECT admission_id, age, {age_band('age')} AS age_group FROM {STAYS}"

REGEX_FILTER_ROWS_SQL = f"""
SELECT admission_id, medical_condition, hospital FROM {CLEAN_STAYS}
WHERE regexp_matches(medical_condition, 'diabetes', 'i') AND regexp_matches(hospital, 'harrowmere', 'i')
"""

TOP_VALUES_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rank, label, value FROM (
  SELECT medical_condition AS label, count(*)::BIGINT AS value FROM {STAYS}
  WHERE medical_condition IS NOT NULL GROUP BY 1 ORDER BY value DESC, label LIMIT 10)
"""

TOP_GROUPS_BY_SUM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rank, label, value FROM (
  SELECT hospital AS label, coalesce(sum(billing_amount), 0.0) AS value FROM {CLEAN_STAYS}
  GROUP BY 1 ORDER BY value DESC, label LIMIT 10)
"""

TOP_GROUPS_BY_MEAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, label) AS INTEGER) AS rank, label, value FROM (
  SELECT doctor AS label, avg(billing_amount) AS value FROM {CLEAN_STAYS}
  GROUP BY 1 ORDER BY value DESC NULLS LAST, label LIMIT 10)
"""

AGE_BAND_CHART_SQL = f"""
WITH bands(band_order, age_group) AS (VALUES (1, '0-20'), (2, '21-40'), (3, '41-60'), (4, '61-80'), (5, '81+')),
per AS (SELECT {age_band('age')} AS age_group, count(*) AS n, sum(billing_amount) AS s, avg(billing_amount) AS m
        FROM {CLEAN_STAYS} GROUP BY 1)
SELECT CAST(band_order AS INTEGER) AS band_order, age_group, coalesce(n, 0)::BIGINT AS n_stays,
  coalesce(s, 0.0) AS billing_sum, m AS billing_mean
FROM bands LEFT JOIN per USING (age_group) ORDER BY band_order
"""

BILLING_VALUES_SQL = f"SELECT admission_id, billing_amount FROM {CLEAN_STAYS} WHERE billing_amount IS NOT NULL"


def histogram_sql(values: str, bins: int) -> str:
    """Equal-width bins of ``values`` (a query with one column ``v``)."""
    return f"""
WITH v AS (SELECT v FROM ({values}) WHERE v IS NOT NULL),
st AS (SELECT min(v) AS lo, CASE WHEN max(v) = min(v) THEN 1.0 ELSE (max(v) - min(v)) / {bins} END AS w, count(*) AS n FROM v),
b AS (SELECT least(floor((v - lo) / w), {bins - 1})::INTEGER AS bin, count(*) AS c FROM v, st GROUP BY 1)
SELECT r.range::INTEGER AS bin, lo + r.range * w AS left_edge, coalesce(c, 0)::BIGINT AS count
FROM st, range({bins}) r LEFT JOIN b ON b.bin = r.range WHERE st.n > 0
"""


BILLING_HISTOGRAM_SQL = histogram_sql(f"SELECT billing_amount AS v FROM {CLEAN_STAYS}", 20)

_ADMISSION_COLUMNS = (
    ("admission_id", "numeric"), ("name", "categorical"), ("age", "numeric"), ("gender", "categorical"),
    ("blood_type", "categorical"), ("medical_condition", "categorical"), ("date_of_admission", "categorical"),
    ("doctor", "categorical"), ("hospital", "categorical"), ("insurance_provider", "categorical"),
    ("billing_amount", "categorical"), ("room_number", "numeric"), ("admission_type", "categorical"),
    ("discharge_date", "categorical"), ("medication", "categorical"), ("test_results", "categorical"),
)
FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{k}' AS kind, count_if({c} IS NULL)::BIGINT AS null_count FROM admissions"
    for i, (c, k) in enumerate(_ADMISSION_COLUMNS)
)

TOKENS = r"regexp_extract_all(lower(coalesce({}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"

IDF_WEIGHTS_SQL = f"""
WITH docs AS (SELECT admission_id, {TOKENS.format(HEALTHCARE_TEXT)} AS t FROM {CLEAN_STAYS}),
terms AS (SELECT DISTINCT admission_id, unnest(t || list_transform(range(1, greatest(len(t), 1)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM docs),
n AS (SELECT count(*) AS n FROM docs)
SELECT term, count(*)::BIGINT AS df, ln((1 + any_value(n)) / (1 + count(*))) + 1 AS idf FROM terms, n GROUP BY term
"""

_FALLBACK_TEXT = "concat_ws(' ', name, medical_condition, doctor, hospital, medication, test_results)"

HEALTHCARE_FALLBACK_INDEX_SQL = f"""
WITH docs AS (SELECT admission_id, {TOKENS.format(_FALLBACK_TEXT)} AS t FROM {STAYS}),
terms AS (SELECT admission_id, unnest(t || list_transform(range(1, greatest(len(t), 1)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM docs),
counts AS (SELECT admission_id, term, count(*) AS c FROM terms GROUP BY ALL),
n AS (SELECT count(*) AS n FROM docs),
vocab AS (SELECT term, ln((1 + any_value(n)) / (1 + count(*))) + 1 AS idf FROM counts, n GROUP BY term ORDER BY sum(c) DESC, term LIMIT 20000),
w AS (SELECT admission_id, term, c * idf AS w FROM counts JOIN vocab USING (term))
SELECT admission_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY admission_id)) AS weight FROM w
"""
