"""Plain-SQL statements, for DuckDB, of what the queries return.

They run over the registry tables registered as views under their own names
(project_rows, departments, sector_catalog, dashboard_selections) and restate
the cleaning rules and every query independently of the Spark plans; the
tests compare the two.  Each statement is a top-level constant named for the
query it states; ``STATEMENTS`` maps query names to them.
"""

from __future__ import annotations


# Unicode white space (the characters Python's str.isspace accepts).
_WS = (r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _date(col: str) -> str:
    t = _trim(col)
    time = r"( \d{1,2}:\d{2}(:\d{2})?)?"
    dmy = r"(\d{1,2})/(\d{1,2})/(\d{4})" + time
    iso = r"(\d{4})-(\d{1,2})-(\d{1,2})" + time
    return f"""CASE
      WHEN regexp_full_match({t}, '{dmy}') THEN try_strptime(
        regexp_extract({t}, '{dmy}', 3) || '-' || regexp_extract({t}, '{dmy}', 2) || '-'
        || regexp_extract({t}, '{dmy}', 1), '%Y-%m-%d')::DATE
      WHEN regexp_full_match({t}, '{iso}') THEN try_strptime(
        regexp_extract({t}, '{iso}', 1) || '-' || regexp_extract({t}, '{iso}', 2) || '-'
        || regexp_extract({t}, '{iso}', 3), '%Y-%m-%d')::DATE
    END"""


def _fold(expr: str) -> str:
    return f"strip_accents(upper({expr}))"


_LEVEL = f"""CASE
      WHEN {_fold(_trim('entity'))} LIKE '%GOBIERNO REGIONAL%'
        OR {_fold(_trim('entity'))} LIKE 'REGION %' THEN 'GOBIERNO REGIONAL'
      WHEN {_fold(_trim('entity'))} LIKE '%MUNICIPALIDAD%'
        OR {_fold(_trim('entity'))} LIKE '%MANCOMUNIDAD MUNICIPAL%' THEN 'GOBIERNO LOCAL'
      WHEN regexp_matches({_fold(_trim('entity'))},
        'AUTORIDAD|CONGRESO|EMPRESA|ESSALUD|FONDO|FUERO MILITAR|JNE|MINISTERIO|NACIONAL|ONPE|ORGANISMO|PODER JUDICIAL|RENIEC|SUNARP|SUNAT')
        OR {_fold(_trim('entity'))} LIKE 'PRESIDENCIA%' THEN 'GOBIERNO NACIONAL'
      ELSE 'OTROS' END"""


_WORD = f"trim(regexp_extract({_fold(_trim('project_name'))}, '^[{_WS}]*([^{_WS}]*)', 1), ',.;:')"


_TYPE = f"""CASE WHEN {_WORD} IN ('MEJORAMIENTO', 'CREACION', 'CONSTRUCCION', 'INSTALACION',
      'ADQUISICION', 'AMPLIACION', 'FORTALECIMIENTO', 'REHABILITACION', 'RECUPERACION',
      'MANTENIMIENTO', 'EQUIPAMIENTO', 'IMPLEMENTACION', 'ESTUDIOS', 'PROGRAMA', 'PROYECTO')
      THEN {_WORD} ELSE 'OTROS' END"""


def _place(col: str) -> str:
    t = _trim(col)
    return f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'NO ESPECIFICADO' ELSE {t} END"


STAGED = f"""staged AS (
  SELECT src_file, src_row, project_code,
    {_trim('project_name')} AS project_name, {_trim('sector')} AS sector,
    {_trim('entity')} AS entity, {_trim('status')} AS status,
    CASE WHEN {_trim('executing_unit')} IN ('', 'nan') THEN NULL
         ELSE {_trim('executing_unit')} END AS executing_unit,
    {_place('department')} AS department, {_place('province')} AS province,
    {_place('district')} AS district, geo_code,
    round(approved_amount, 2)::DECIMAL(18,2) AS approved_amount,
    round(updated_cost, 2)::DECIMAL(18,2) AS updated_cost,
    coalesce(trunc(beneficiaries), 0)::BIGINT AS beneficiaries,
    {_date('registered_on')} AS registered_on, {_date('approved_on')} AS approved_on,
    {_LEVEL} AS gov_level, {_TYPE} AS intervention_type
  FROM project_rows WHERE project_code IS NOT NULL)"""


VIEW = STAGED + """,
location AS (
  SELECT geo_code,
    arg_min(department, (src_file, src_row)) AS department,
    arg_min(province, (src_file, src_row)) AS province,
    arg_min(district, (src_file, src_row)) AS district
  FROM staged WHERE geo_code IS NOT NULL GROUP BY geo_code),
star AS (
  SELECT row_number() OVER (ORDER BY s.src_file, s.src_row) AS fact_id, s.project_code,
    s.sector, s.entity, s.status, s.executing_unit, s.gov_level, s.intervention_type,
    l.department, l.province, l.district, s.registered_on,
    year(s.registered_on)::INT AS year, month(s.registered_on)::INT AS month,
    monthname(s.registered_on) AS month_name, s.approved_on, s.approved_amount,
    s.updated_cost, s.beneficiaries, (s.updated_cost - s.approved_amount) AS cost_variance,
    s.department AS own_department
  FROM staged s JOIN location l USING (geo_code)
  WHERE s.registered_on IS NOT NULL),
zoned AS (
  SELECT star.*, coalesce(d.zone, 'RESTO') AS zone
  FROM star LEFT JOIN departments d ON star.department = d.department),
zones AS (SELECT * FROM (VALUES ('CAPITAL'), ('SELVA'), ('RESTO')) z(zone))
"""


def _with_view(body: str) -> str:
    """``body`` over the star view; a body starting with ',' adds more
    common table expressions before its SELECT."""
    body = body.lstrip()
    if body.startswith(","):
        return "WITH " + VIEW.rstrip() + body
    return "WITH " + VIEW + body


_KPI_LABELS = """
      SELECT *, format('{:,}', facts) AS facts_label,
        'S/ ' || format('{:,.1f}', approved::DOUBLE / 1e6) || 'M' AS approved_label,
        'S/ ' || format('{:,.1f}', cost::DOUBLE / 1e6) || 'M' AS cost_label,
        format('{:,}', beneficiaries) AS beneficiaries_label,
        format('{:+.1f}', variation_pct) || '%' AS variation_label
      FROM kpi"""


_LEVELS = """(VALUES (1, 'GOBIERNO NACIONAL'), (2, 'GOBIERNO REGIONAL'), (3, 'GOBIERNO LOCAL'),
  (4, 'OTROS')) lv(gov_level_id, gov_level)"""


_TYPES = """(VALUES (1, 'MEJORAMIENTO'), (2, 'CREACION'), (3, 'CONSTRUCCION'), (4, 'INSTALACION'),
  (5, 'ADQUISICION'), (6, 'AMPLIACION'), (7, 'FORTALECIMIENTO'), (8, 'REHABILITACION'),
  (9, 'RECUPERACION'), (10, 'MANTENIMIENTO'), (11, 'EQUIPAMIENTO'), (12, 'IMPLEMENTACION'),
  (13, 'ESTUDIOS'), (14, 'PROGRAMA'), (15, 'PROYECTO'), (16, 'OTROS'))
  ty(intervention_type_id, intervention_type)"""


def _text_dim(col: str) -> str:
    return (f"d_{col} AS (SELECT row_number() OVER (ORDER BY {col} COLLATE \"C\") AS id, {col} "
            f"FROM (SELECT DISTINCT {col} FROM staged WHERE {col} IS NOT NULL))")


FACT = STAGED + ",\n" + ",\n".join(_text_dim(c) for c in
                                     ("sector", "entity", "status", "executing_unit")) + """,
d_date AS (SELECT row_number() OVER (ORDER BY date) AS id, date FROM (
  SELECT registered_on AS date FROM staged WHERE registered_on IS NOT NULL
  UNION SELECT approved_on FROM staged WHERE approved_on IS NOT NULL)),
d_location AS (SELECT row_number() OVER (ORDER BY f) AS id, geo_code FROM (
  SELECT geo_code, min((src_file, src_row)) AS f FROM staged
  WHERE geo_code IS NOT NULL GROUP BY geo_code)),
d_project AS (SELECT row_number() OVER (ORDER BY f) AS id, project_code FROM (
  SELECT project_code, min((src_file, src_row)) AS f FROM staged GROUP BY project_code)),
fact AS (
  SELECT row_number() OVER (ORDER BY s.src_file, s.src_row) AS fact_id, p.id AS project_id,
    r.id AS registered_date_id, a.id AS approved_date_id, l.id AS location_id,
    se.id AS sector_id, en.id AS entity_id, st.id AS status_id, eu.id AS executing_unit_id,
    lv.gov_level_id, ty.intervention_type_id, s.approved_amount, s.updated_cost,
    s.beneficiaries, (s.updated_cost - s.approved_amount)::DECIMAL(18,2) AS cost_variance
  FROM staged s
  LEFT JOIN d_project p ON p.project_code = s.project_code
  LEFT JOIN d_date r ON r.date = s.registered_on
  LEFT JOIN d_date a ON a.date = s.approved_on
  LEFT JOIN d_location l ON l.geo_code = s.geo_code
  LEFT JOIN d_sector se ON se.sector = s.sector
  LEFT JOIN d_entity en ON en.entity = s.entity
  LEFT JOIN d_status st ON st.status = s.status
  LEFT JOIN d_executing_unit eu ON eu.executing_unit = s.executing_unit
  LEFT JOIN """ + _LEVELS + """ USING (gov_level)
  LEFT JOIN """ + _TYPES + """ USING (intervention_type)
  WHERE s.registered_on IS NOT NULL)
"""


_ROWS_DEDUP = """
  SELECT src_file, src_row, any_value(project_code) AS project_code,
    any_value(project_name) AS project_name, any_value(approved_amount) AS approved_amount,
    any_value(registered_on) AS registered_on
  FROM project_rows GROUP BY src_file, src_row"""


_MATCHED = """
      , matched AS (
        SELECT s.selection_id, v.* FROM dashboard_selections s JOIN star v ON
          (s.sectors IS NULL OR len(s.sectors) = 0 OR list_contains(s.sectors, v.sector))
          AND (s.gov_levels IS NULL OR len(s.gov_levels) = 0 OR list_contains(s.gov_levels, v.gov_level))
          AND (s.statuses IS NULL OR len(s.statuses) = 0 OR list_contains(s.statuses, v.status))
          AND (s.entities IS NULL OR len(s.entities) = 0 OR list_contains(s.entities, v.entity))
          AND (s.start_date IS NULL OR s.end_date IS NULL
               OR v.registered_on BETWEEN s.start_date AND s.end_date))"""


CLEAN_SOURCE_SQL = "WITH " + STAGED + " SELECT * FROM staged"


STAR_VIEW_SQL = _with_view(
        "SELECT * EXCLUDE (own_department) FROM star")


ENTITY_LEVELS_SQL = "WITH " + STAGED + " SELECT DISTINCT entity, gov_level FROM staged"


NAME_TYPES_SQL = "WITH " + STAGED + " SELECT DISTINCT project_name, intervention_type FROM staged"


ZONE_CONCENTRATION_SQL = _with_view("""
      SELECT zone, coalesce(sum(approved_amount), 0)::DECIMAL(28,2) AS approved,
        100.0 * coalesce(sum(approved_amount), 0) / nullif((SELECT sum(approved_amount) FROM star), 0) AS pct
      FROM zones LEFT JOIN zoned USING (zone) GROUP BY zone""")


SECTOR_SHARE_SQL = _with_view("""
      SELECT sector, sum(approved_amount)::DECIMAL(28,2) AS approved,
        100.0 * sum(approved_amount) / nullif((SELECT sum(approved_amount) FROM star), 0) AS pct,
        row_number() OVER (ORDER BY sum(approved_amount) DESC, sector)::INT AS rank
      FROM star GROUP BY sector""")


OVERRUN_BY_SECTOR_SQL = _with_view("""
      SELECT sector, approved, cost, variance,
        CASE WHEN approved > 0 THEN 100.0 * variance / approved ELSE 0 END AS pct,
        CASE WHEN sector IS NOT NULL THEN row_number() OVER (
          PARTITION BY sector IS NULL ORDER BY variance DESC, sector) END::INT AS rank
      FROM (SELECT sector, sum(approved_amount)::DECIMAL(28,2) AS approved,
              sum(updated_cost)::DECIMAL(28,2) AS cost,
              (sum(updated_cost) - sum(approved_amount))::DECIMAL(28,2) AS variance
            FROM star GROUP BY ROLLUP (sector))""")


PEAK_YEAR_GEOGRAPHY_SQL = _with_view("""
      , peak AS (SELECT year FROM star GROUP BY year
                 ORDER BY sum(approved_amount) DESC, year LIMIT 1)
      SELECT z.zone, (SELECT year FROM peak)::INT AS peak_year,
        100.0 * coalesce((SELECT sum(approved_amount) FROM zoned
                          WHERE zone = z.zone AND year = (SELECT year FROM peak)), 0)
          / nullif((SELECT sum(approved_amount) FROM star WHERE year = (SELECT year FROM peak)), 0)
          AS peak_pct,
        100.0 * coalesce((SELECT sum(approved_amount) FROM zoned
                          WHERE zone = z.zone AND year < (SELECT year FROM peak)), 0)
          / nullif((SELECT sum(approved_amount) FROM star WHERE year < (SELECT year FROM peak)), 0)
          AS prior_pct
      FROM zones z""")


PER_CAPITA_INVESTMENT_SQL = _with_view("""
      SELECT d.department, d.population::BIGINT AS population,
        coalesce(sum(s.approved_amount), 0)::DECIMAL(28,2) AS approved,
        CASE WHEN d.population <> 0 THEN coalesce(sum(s.approved_amount), 0) / d.population END
          AS per_capita
      FROM departments d LEFT JOIN (
        SELECT * FROM star WHERE sector IN (SELECT sector FROM sector_catalog WHERE basic_service)
      ) s ON s.department = d.department
      GROUP BY d.department, d.population""")


CAPITAL_GAP_BY_YEAR_SQL = _with_view("""
      SELECT year, capital, rest, (capital - rest)::DECIMAL(28,2) AS gap,
        ((capital - rest) - lag(capital - rest) OVER (ORDER BY year))::DECIMAL(28,2) AS change
      FROM (SELECT year,
              coalesce(sum(approved_amount) FILTER (WHERE department IN (
                SELECT department FROM departments WHERE zone = 'CAPITAL')), 0)::DECIMAL(28,2) AS capital,
              coalesce(sum(approved_amount) FILTER (WHERE department NOT IN (
                SELECT department FROM departments WHERE zone = 'CAPITAL')), 0)::DECIMAL(28,2) AS rest
            FROM star GROUP BY year)""")


BASIC_SERVICES_SHARE_SQL = _with_view("""
      SELECT zone, coalesce(sum(approved_amount), 0)::DECIMAL(28,2) AS approved,
        coalesce(sum(approved_amount) FILTER (WHERE sector IN (
          SELECT sector FROM sector_catalog WHERE basic_service)), 0)::DECIMAL(28,2) AS basic,
        100.0 * coalesce(sum(approved_amount) FILTER (WHERE sector IN (
          SELECT sector FROM sector_catalog WHERE basic_service)), 0)
          / nullif(coalesce(sum(approved_amount), 0), 0) AS pct
      FROM zones LEFT JOIN zoned USING (zone) GROUP BY zone""")


DAYS_TO_APPROVAL_SQL = _with_view("""
      SELECT department, count(*) AS n, avg(approved_on - registered_on) AS avg_days,
        min(approved_on - registered_on)::INT AS min_days,
        max(approved_on - registered_on)::INT AS max_days
      FROM star WHERE approved_on IS NOT NULL GROUP BY department""")


INVESTMENT_CUBE_SQL = _with_view("""
      SELECT sector, department, gov_level,
        grouping(sector, department, gov_level)::INT AS grouping_id, count(*) AS facts,
        sum(approved_amount)::DECIMAL(28,2) AS approved, sum(updated_cost)::DECIMAL(28,2) AS cost,
        (sum(updated_cost) - sum(approved_amount))::DECIMAL(28,2) AS variance
      FROM star GROUP BY CUBE (sector, department, gov_level)""")


LEVEL_BY_DEPARTMENT_SQL = _with_view("""
      SELECT department,
        coalesce(sum(approved_amount) FILTER (WHERE gov_level = 'GOBIERNO NACIONAL'), 0)::DECIMAL(28,2) AS nacional,
        coalesce(sum(approved_amount) FILTER (WHERE gov_level = 'GOBIERNO REGIONAL'), 0)::DECIMAL(28,2) AS regional,
        coalesce(sum(approved_amount) FILTER (WHERE gov_level = 'GOBIERNO LOCAL'), 0)::DECIMAL(28,2) AS local,
        coalesce(sum(approved_amount) FILTER (WHERE gov_level = 'OTROS'), 0)::DECIMAL(28,2) AS otros,
        sum(approved_amount)::DECIMAL(28,2) AS total
      FROM star GROUP BY department""")


DIM_SECTOR_SQL = "WITH " + STAGED + """ SELECT row_number() OVER (ORDER BY sector COLLATE "C")
        AS sector_id, sector FROM (SELECT DISTINCT sector FROM staged WHERE sector IS NOT NULL)"""


DIM_ENTITY_SQL = "WITH " + STAGED + """ SELECT row_number() OVER (ORDER BY entity COLLATE "C")
        AS entity_id, entity FROM (SELECT DISTINCT entity FROM staged WHERE entity IS NOT NULL)"""


DIM_STATUS_SQL = "WITH " + STAGED + """ SELECT row_number() OVER (ORDER BY status COLLATE "C")
        AS status_id, status FROM (SELECT DISTINCT status FROM staged WHERE status IS NOT NULL)"""


DIM_EXECUTING_UNIT_SQL = "WITH " + STAGED + """ SELECT row_number() OVER (
        ORDER BY executing_unit COLLATE "C") AS executing_unit_id, executing_unit
        FROM (SELECT DISTINCT executing_unit FROM staged WHERE executing_unit IS NOT NULL)"""


DIM_LOCATION_SQL = "WITH " + STAGED + """ SELECT row_number() OVER (ORDER BY f) AS location_id,
        geo_code, department, province, district FROM (
          SELECT geo_code, min((src_file, src_row)) AS f,
            arg_min(department, (src_file, src_row)) AS department,
            arg_min(province, (src_file, src_row)) AS province,
            arg_min(district, (src_file, src_row)) AS district
          FROM staged WHERE geo_code IS NOT NULL GROUP BY geo_code)"""


DIM_PROJECT_SQL = "WITH " + STAGED + """ SELECT row_number() OVER (ORDER BY f) AS project_id,
        project_code, project_name FROM (
          SELECT project_code, min((src_file, src_row)) AS f,
            arg_min(project_name, (src_file, src_row)) AS project_name
          FROM staged GROUP BY project_code)"""


DIM_DATE_SQL = "WITH " + STAGED + """ SELECT row_number() OVER (ORDER BY date) AS date_id, date,
        year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
        monthname(date) AS month_name, week(date)::INT AS iso_week, day(date)::INT AS day,
        dayname(date) AS day_name, isodow(date) >= 6 AS is_weekend
        FROM (SELECT registered_on AS date FROM staged WHERE registered_on IS NOT NULL
              UNION SELECT approved_on FROM staged WHERE approved_on IS NOT NULL)"""


AUDIT_LOG_SQL = _with_view("""
      SELECT fact_id AS log_id, 'INSERT' AS action, fact_id, project_code,
        TIMESTAMP '2024-09-30 00:00:00' AS logged_at, 'etl' AS user_name FROM star""")


CHECK_LIMITS_SQL = "WITH " + STAGED + """ SELECT * FROM (VALUES
        ('sector', 'max_length', 150.00, (SELECT count(*) FROM staged WHERE length(sector) > 150)),
        ('entity', 'max_length', 250.00, (SELECT count(*) FROM staged WHERE length(entity) > 250)),
        ('executing_unit', 'max_length', 250.00, (SELECT count(*) FROM staged WHERE length(executing_unit) > 250)),
        ('status', 'max_length', 50.00, (SELECT count(*) FROM staged WHERE length(status) > 50)),
        ('department', 'max_length', 100.00, (SELECT count(*) FROM staged WHERE length(department) > 100)),
        ('province', 'max_length', 100.00, (SELECT count(*) FROM staged WHERE length(province) > 100)),
        ('district', 'max_length', 100.00, (SELECT count(*) FROM staged WHERE length(district) > 100)),
        ('project_name', 'max_length', 0.00, 0),
        ('beneficiaries', 'numeric_range', 2147483647.00, (SELECT count(*) FROM staged WHERE abs(beneficiaries) > 2147483647)),
        ('approved_amount', 'numeric_range', 9999999999999999.99, (SELECT count(*) FROM staged WHERE abs(approved_amount) > 9999999999999999.99)),
        ('updated_cost', 'numeric_range', 9999999999999999.99, (SELECT count(*) FROM staged WHERE abs(updated_cost) > 9999999999999999.99))
      ) t(column_name, rule, "limit", violations)"""


QUARANTINE_REJECTED_ROWS_SQL = f"""
      SELECT src_file, src_row, project_code, registered_on,
        CASE WHEN project_code IS NULL THEN 'missing_code' ELSE 'invalid_registration_date' END AS reason
      FROM project_rows WHERE project_code IS NULL OR ({_date('registered_on')}) IS NULL"""


DUPLICATE_SOURCE_ROWS_SQL = """
      SELECT src_file, src_row, count(*) AS copies, max(project_code) AS project_code
      FROM project_rows GROUP BY src_file, src_row HAVING count(*) > 1"""


DATE_PARSE_FAILURES_SQL = f"""
      SELECT src_file, count(*) AS rows,
        count(*) FILTER (WHERE ({_date('registered_on')}) IS NULL) AS registered_invalid,
        count(*) FILTER (WHERE approved_on IS NULL) AS approved_missing,
        count(*) FILTER (WHERE approved_on IS NOT NULL AND ({_date('approved_on')}) IS NULL)
          AS approved_invalid
      FROM project_rows GROUP BY src_file"""


GEO_CODE_CONFLICTS_SQL = "WITH " + STAGED + """,
      loc AS (SELECT geo_code, arg_min(department, (src_file, src_row)) AS kept_department,
                arg_min(province, (src_file, src_row)) AS kept_province,
                arg_min(district, (src_file, src_row)) AS kept_district
              FROM staged GROUP BY geo_code)
      SELECT geo_code, count(DISTINCT (department, province, district)) AS variants,
        count(*) AS rows, any_value(kept_department) AS kept_department,
        any_value(kept_province) AS kept_province, any_value(kept_district) AS kept_district
      FROM staged JOIN loc USING (geo_code) GROUP BY geo_code
      HAVING count(DISTINCT (department, province, district)) > 1"""


MULTIREGIONAL_PROJECTS_SQL = _with_view("""
      SELECT project_code, count(DISTINCT own_department) AS departments, count(*) AS facts,
        sum(approved_amount)::DECIMAL(28,2) AS approved
      FROM star GROUP BY project_code HAVING count(DISTINCT own_department) > 1""")


MONTHLY_REGISTRATIONS_SQL = _with_view("""
      SELECT year, month, count(*) AS facts, sum(approved_amount)::DECIMAL(28,2) AS approved,
        sum(updated_cost)::DECIMAL(28,2) AS cost FROM star GROUP BY year, month""")


TOP_OVERRUN_PROJECTS_SQL = _with_view("""
      , per AS (SELECT project_code, sum(cost_variance)::DECIMAL(28,2) AS variance,
                  count(*) AS facts FROM star GROUP BY project_code),
      names AS (SELECT project_code, arg_min(project_name, (src_file, src_row)) AS project_name
                FROM staged GROUP BY project_code)
      SELECT row_number() OVER (ORDER BY variance DESC, project_code)::INT AS rank,
        project_code, project_name, facts, variance
      FROM per JOIN names USING (project_code)
      ORDER BY variance DESC, project_code LIMIT 100""")


EXECUTING_UNIT_SUMMARY_SQL = _with_view("""
      SELECT executing_unit, count(*) AS facts, count(DISTINCT project_code) AS projects,
        sum(approved_amount)::DECIMAL(28,2) AS approved,
        count(*) FILTER (WHERE cost_variance > 0) AS overrun_facts,
        100.0 * count(*) FILTER (WHERE cost_variance > 0) / count(*) AS overrun_pct
      FROM star GROUP BY executing_unit""")


STATUS_BY_YEAR_SQL = _with_view("""
      SELECT year, status, count(*) AS facts, sum(approved_amount)::DECIMAL(28,2) AS approved
      FROM star GROUP BY year, status""")


COST_PER_BENEFICIARY_SQL = _with_view("""
      SELECT sector, count(*) AS facts, sum(beneficiaries)::BIGINT AS beneficiaries,
        sum(updated_cost)::DECIMAL(28,2) AS cost, sum(updated_cost) / sum(beneficiaries)
          AS cost_per_beneficiary
      FROM star WHERE beneficiaries <> 0 GROUP BY sector""")


APPROVAL_LAG_MEDIAN_SQL = _with_view("""
      SELECT sector, count(*) AS n, median(approved_on - registered_on)::DOUBLE AS median_days
      FROM star WHERE approved_on IS NOT NULL GROUP BY sector""")


YEARLY_GROWTH_SQL = _with_view("""
      SELECT year, approved, previous,
        CASE WHEN previous <> 0 THEN 100.0 * (approved - previous) / previous END AS growth_pct
      FROM (SELECT year, sum(approved_amount)::DECIMAL(28,2) AS approved,
              lag(sum(approved_amount)::DECIMAL(28,2)) OVER (ORDER BY year) AS previous
            FROM star GROUP BY year)""")


CUMULATIVE_AMOUNT_BY_DEPARTMENT_SQL = _with_view("""
      SELECT department, year, approved,
        sum(approved) OVER (PARTITION BY department ORDER BY year)::DECIMAL(28,2) AS cumulative
      FROM (SELECT department, year, sum(approved_amount)::DECIMAL(28,2) AS approved
            FROM star GROUP BY department, year)""")


DEPARTMENT_RANK_BY_YEAR_SQL = _with_view("""
      SELECT year, department, approved,
        rank() OVER (PARTITION BY year ORDER BY approved DESC)::INT AS rank
      FROM (SELECT year, department, sum(approved_amount)::DECIMAL(28,2) AS approved
            FROM star GROUP BY year, department)""")


SECTOR_CONCENTRATION_HHI_SQL = _with_view("""
      SELECT department, sum(amt)::DECIMAL(28,2) AS approved, count(*) AS sectors,
        CASE WHEN sum(amt) <> 0 THEN sum(power(amt::DOUBLE / tot::DOUBLE, 2)) END AS hhi
      FROM (SELECT department, sector, sum(approved_amount) AS amt,
              sum(sum(approved_amount)) OVER (PARTITION BY department) AS tot
            FROM star GROUP BY department, sector)
      GROUP BY department""")


PARETO_PROJECTS_SQL = _with_view("""
      , ranked AS (
        SELECT department, approved_amount,
          sum(approved_amount) OVER (PARTITION BY department ORDER BY approved_amount DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
          row_number() OVER (PARTITION BY department ORDER BY approved_amount DESC) AS k,
          sum(approved_amount) OVER (PARTITION BY department) AS tot,
          count(*) OVER (PARTITION BY department) AS n
        FROM star)
      SELECT department, any_value(n) AS facts,
        CASE WHEN any_value(tot) = 0 THEN 0 ELSE min(k) FILTER (WHERE run >= 0.8 * tot) END AS top_facts,
        100.0 * CASE WHEN any_value(tot) = 0 THEN 0
                     ELSE min(k) FILTER (WHERE run >= 0.8 * tot) END / any_value(n) AS top_pct
      FROM ranked GROUP BY department""")


FLAG_AMOUNT_OUTLIERS_SQL = _with_view("""
      , stats AS (SELECT sector, avg(approved_amount::DOUBLE) AS m,
                    stddev_pop(approved_amount::DOUBLE) AS sd FROM star GROUP BY sector)
      SELECT fact_id, project_code, sector, approved_amount,
        (approved_amount::DOUBLE - m) / sd AS z
      FROM star JOIN stats USING (sector)
      WHERE sd > 0 AND approved_amount::DOUBLE > m + 3 * sd""")


DASHBOARD_FILTER_OPTIONS_SQL = _with_view("""
      , vals AS (
        SELECT 'sector' AS filter, sector AS value FROM star UNION
        SELECT 'gov_level', gov_level FROM star UNION
        SELECT 'status', status FROM star UNION
        SELECT 'entity', entity FROM star)
      SELECT filter, value,
        row_number() OVER (PARTITION BY filter ORDER BY value COLLATE "C")::INT AS position,
        NULL::DATE AS date
      FROM vals WHERE value IS NOT NULL
      UNION ALL SELECT 'date', 'min', 1, (SELECT min(registered_on) FROM star)
      UNION ALL SELECT 'date', 'max', 2, (SELECT max(registered_on) FROM star)""")


DASHBOARD_KPIS_SQL = _with_view("""
      , matched AS (
        SELECT s.selection_id, v.* FROM dashboard_selections s JOIN star v ON
          (s.sectors IS NULL OR len(s.sectors) = 0 OR list_contains(s.sectors, v.sector))
          AND (s.gov_levels IS NULL OR len(s.gov_levels) = 0 OR list_contains(s.gov_levels, v.gov_level))
          AND (s.statuses IS NULL OR len(s.statuses) = 0 OR list_contains(s.statuses, v.status))
          AND (s.entities IS NULL OR len(s.entities) = 0 OR list_contains(s.entities, v.entity))
          AND (s.start_date IS NULL OR s.end_date IS NULL
               OR v.registered_on BETWEEN s.start_date AND s.end_date))
      , kpi AS (SELECT s.selection_id, count(m.fact_id) AS facts,
        coalesce(sum(m.approved_amount), 0)::DECIMAL(28,2) AS approved,
        coalesce(sum(m.updated_cost), 0)::DECIMAL(28,2) AS cost,
        coalesce(sum(m.beneficiaries), 0)::BIGINT AS beneficiaries,
        CASE WHEN coalesce(sum(m.approved_amount), 0) > 0
          THEN 100.0 * (sum(m.updated_cost) - sum(m.approved_amount)) / sum(m.approved_amount)
          ELSE 0 END AS variation_pct
      FROM dashboard_selections s LEFT JOIN matched m USING (selection_id)
      GROUP BY s.selection_id)""" + _KPI_LABELS)


KPI_TOTALS_SQL = _with_view("""
      SELECT count(*) AS facts, coalesce(sum(approved_amount), 0)::DECIMAL(28,2) AS approved,
        coalesce(sum(updated_cost), 0)::DECIMAL(28,2) AS cost,
        coalesce(sum(beneficiaries), 0)::BIGINT AS beneficiaries,
        CASE WHEN sum(approved_amount) > 0
          THEN 100.0 * (sum(updated_cost) - sum(approved_amount)) / sum(approved_amount)
          ELSE 0 END AS variation_pct
      FROM star""")


AMOUNT_BY_LEVEL_SQL = _with_view("""
      SELECT gov_level, sum(approved_amount)::DECIMAL(28,2) AS approved,
        100.0 * sum(approved_amount) / sum(sum(approved_amount)) OVER () AS pct
      FROM star GROUP BY gov_level""")


YEARLY_EVOLUTION_SQL = _with_view("""
      SELECT year, sum(approved_amount)::DECIMAL(28,2) AS approved,
        sum(updated_cost)::DECIMAL(28,2) AS cost FROM star GROUP BY year""")


DATE_BOUNDS_SQL = _with_view("""
      SELECT min(registered_on) AS min_date, max(registered_on) AS max_date FROM star""")


TOP_SECTORS_BY_AMOUNT_SQL = _with_view("""
      SELECT row_number() OVER (ORDER BY sum(approved_amount) DESC, sector)::INT AS rank, sector,
        sum(approved_amount)::DECIMAL(28,2) AS approved_amount
      FROM star GROUP BY sector ORDER BY rank LIMIT 10""")


TOP_TYPES_BY_COUNT_SQL = _with_view("""
      SELECT row_number() OVER (ORDER BY count(*) DESC, intervention_type)::INT AS rank,
        intervention_type, count(*) AS facts
      FROM star GROUP BY intervention_type ORDER BY rank LIMIT 10""")


TOP_DEPARTMENTS_BY_BENEFICIARIES_SQL = _with_view("""
      SELECT row_number() OVER (ORDER BY sum(beneficiaries) DESC, department)::INT AS rank,
        department, sum(beneficiaries)::BIGINT AS beneficiaries
      FROM star GROUP BY department ORDER BY rank LIMIT 10""")


TOP_DEPARTMENTS_BY_AMOUNT_SQL = _with_view("""
      SELECT row_number() OVER (ORDER BY sum(approved_amount) DESC, department)::INT AS rank,
        department, sum(approved_amount)::DECIMAL(28,2) AS approved_amount
      FROM star GROUP BY department ORDER BY rank LIMIT 10""")


UNION_DATES_SQL = "WITH " + STAGED + """
      SELECT registered_on AS date FROM staged WHERE registered_on IS NOT NULL
      UNION SELECT approved_on FROM staged WHERE approved_on IS NOT NULL"""


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
        f"count(DISTINCT {c}) AS distinct_values FROM project_rows"
        for c in ("src_file", "src_row", "project_code", "project_name", "approved_amount",
                  "status", "sector", "entity", "executing_unit", "registered_on",
                  "approved_on", "updated_cost", "description", "beneficiaries", "department",
                  "province", "district", "geo_code"))


DIM_GOV_LEVEL_SQL = "SELECT * FROM " + _LEVELS


DIM_INTERVENTION_TYPE_SQL = "SELECT * FROM " + _TYPES


BUILD_FACT_SQL = "WITH " + FACT + " SELECT * FROM fact"


READ_MART_JDBC_SQL = "WITH " + FACT + " SELECT * FROM fact"


CATEGORY_DISTRIBUTION_SQL = "WITH " + FACT + """,
      members AS (
        SELECT 'status' AS dimension, status AS member, id AS member_id FROM d_status
        UNION ALL SELECT 'gov_level', gov_level, gov_level_id FROM """ + _LEVELS + """
        UNION ALL SELECT 'intervention_type', intervention_type, intervention_type_id
          FROM """ + _TYPES + """),
      counts AS (
        SELECT 'status' AS dimension, status_id AS member_id, count(*) AS n FROM fact GROUP BY 2
        UNION ALL SELECT 'gov_level', gov_level_id, count(*) FROM fact GROUP BY 2
        UNION ALL SELECT 'intervention_type', intervention_type_id, count(*) FROM fact GROUP BY 2)
      SELECT m.dimension, m.member, m.member_id, coalesce(c.n, 0) AS facts,
        100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM fact) AS pct
      FROM members m LEFT JOIN counts c USING (dimension, member_id)"""


LOAD_MART_SQL = "WITH " + FACT + """
      SELECT * FROM (VALUES
        ('raw_rows', (SELECT count(*) FROM project_rows)),
        ('dropped_missing_code', (SELECT count(*) FROM project_rows WHERE project_code IS NULL)),
        ('staged_rows', (SELECT count(*) FROM staged)),
        ('dropped_undated', (SELECT count(*) FROM staged WHERE registered_on IS NULL)),
        ('dim_date', (SELECT count(*) FROM d_date)),
        ('dim_sector', (SELECT count(*) FROM d_sector)),
        ('dim_entity', (SELECT count(*) FROM d_entity)),
        ('dim_executing_unit', (SELECT count(*) FROM d_executing_unit)),
        ('dim_status', (SELECT count(*) FROM d_status)),
        ('dim_location', (SELECT count(*) FROM d_location)),
        ('dim_gov_level', 4), ('dim_intervention_type', 16),
        ('dim_project', (SELECT count(*) FROM d_project)),
        ('fact_investment', (SELECT count(*) FROM fact)),
        ('audit_log', (SELECT count(*) FROM fact))) t(metric, rows)"""


STREAM_RUNNING_TOTALS_SQL = _with_view("""
      SELECT own_department AS department, count(*) AS facts,
        sum(approved_amount)::DECIMAL(28,2) AS approved
      FROM star GROUP BY own_department""")


STREAM_DEDUP_ROWS_SQL = _ROWS_DEDUP


STREAM_LATE_ROWS_SQL = f"""
      WITH rows AS ({_ROWS_DEDUP}),
      dated AS (SELECT src_file, src_row, ({_date('registered_on')}) AS d FROM rows),
      marked AS (SELECT src_file, src_row, d,
        max(d) OVER (PARTITION BY src_file ORDER BY src_row
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM dated)
      SELECT src_file, count(*) AS rows, count(*) FILTER (WHERE d < top) AS late,
        max(top - d) FILTER (WHERE d < top)::INT AS max_lag_days
      FROM marked GROUP BY src_file"""


DASHBOARD_CHARTS_SQL = _with_view(_MATCHED + """,
      agg AS (
        SELECT selection_id, 'level' AS panel, gov_level AS member,
          sum(approved_amount)::DOUBLE AS value,
          100.0 * sum(approved_amount) / nullif(sum(sum(approved_amount)) OVER (
            PARTITION BY selection_id), 0) AS value2
        FROM matched GROUP BY selection_id, gov_level
        UNION ALL SELECT selection_id, 'year', year::VARCHAR, sum(approved_amount)::DOUBLE,
          sum(updated_cost)::DOUBLE FROM matched GROUP BY selection_id, year
        UNION ALL SELECT selection_id, 'top_sector', sector, sum(approved_amount)::DOUBLE, NULL
          FROM matched GROUP BY selection_id, sector
        UNION ALL SELECT selection_id, 'top_type', intervention_type, count(*)::DOUBLE, NULL
          FROM matched GROUP BY selection_id, intervention_type
        UNION ALL SELECT selection_id, 'top_dept_beneficiaries', department,
          sum(beneficiaries)::DOUBLE, NULL FROM matched GROUP BY selection_id, department
        UNION ALL SELECT selection_id, 'top_dept_amount', department,
          sum(approved_amount)::DOUBLE, NULL FROM matched GROUP BY selection_id, department),
      ranked AS (
        SELECT *, CASE WHEN panel IN ('level', 'year')
          THEN row_number() OVER (PARTITION BY selection_id, panel ORDER BY member COLLATE "C")
          ELSE row_number() OVER (PARTITION BY selection_id, panel
                                  ORDER BY value DESC, member COLLATE "C") END AS rank
        FROM agg)
      SELECT selection_id, panel, member, rank::INT AS rank, value, value2 FROM ranked
      WHERE panel IN ('level', 'year') OR rank <= 10""")


ENTITY_NAME_VARIANTS_SQL = "WITH " + STAGED + """
      SELECT folded, count(*) AS variants, sum(n) AS rows FROM (
        SELECT entity, strip_accents(upper(entity)) AS folded, count(*) AS n
        FROM staged GROUP BY entity)
      GROUP BY folded HAVING count(*) >= 2"""


EXPORT_MART_JDBC_SQL = "WITH " + FACT + """
      SELECT * FROM (VALUES
        ('dim_date', 1, (SELECT count(*) FROM d_date)),
        ('dim_sector', 2, (SELECT count(*) FROM d_sector)),
        ('dim_entity', 3, (SELECT count(*) FROM d_entity)),
        ('dim_executing_unit', 4, (SELECT count(*) FROM d_executing_unit)),
        ('dim_status', 5, (SELECT count(*) FROM d_status)),
        ('dim_location', 6, (SELECT count(*) FROM d_location)),
        ('dim_gov_level', 7, 4), ('dim_intervention_type', 8, 16),
        ('dim_project', 9, (SELECT count(*) FROM d_project)),
        ('fact_investment', 10, (SELECT count(*) FROM fact)),
        ('audit_log', 11, (SELECT count(*) FROM fact))) t(table_name, write_order, rows)"""


DEPARTMENT_COMPONENTS_SQL = "WITH RECURSIVE " + STAGED + """,
      dp AS (SELECT DISTINCT project_code, department FROM staged),
      edges AS (SELECT DISTINCT a.department AS src, b.department AS dst
                FROM dp a JOIN dp b USING (project_code)),
      reach(src, dst) AS (
        SELECT src, dst FROM edges
        UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
      comp AS (SELECT src AS department, min(dst COLLATE "C") AS component
               FROM reach GROUP BY src)
      SELECT department, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""


def _integrity_sql() -> str:
    """The integrity report over the tables as stated above: not-null counts,
    values occurring more than once, and fact keys missing from dimensions."""
    from quipu.plans.schema import (DIMENSION_KEYS, DIMENSION_TABLES, FACT_FOREIGN_KEYS,
                                    FACT_OPTIONAL, MART_SCHEMAS)
    source = {"dim_date": DIM_DATE_SQL, "dim_sector": DIM_SECTOR_SQL,
              "dim_entity": DIM_ENTITY_SQL, "dim_executing_unit": DIM_EXECUTING_UNIT_SQL,
              "dim_status": DIM_STATUS_SQL, "dim_location": DIM_LOCATION_SQL,
              "dim_gov_level": DIM_GOV_LEVEL_SQL,
              "dim_intervention_type": DIM_INTERVENTION_TYPE_SQL,
              "dim_project": DIM_PROJECT_SQL, "fact_investment": BUILD_FACT_SQL}
    parts = []
    for table in DIMENSION_TABLES:
        for f in MART_SCHEMAS[table].fields:
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, 'not_null' "
                         f"AS rule, count(*) - count({f.name}) AS violations FROM ({source[table]})")
    for table in DIMENSION_TABLES:
        for c in DIMENSION_KEYS[table]:
            parts.append(f"SELECT '{table}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} "
                         f"FROM ({source[table]}) WHERE {c} IS NOT NULL GROUP BY {c} "
                         f"HAVING count(*) > 1))")
    fact = source["fact_investment"]
    for f in MART_SCHEMAS["fact_investment"].fields:
        if f.name not in FACT_OPTIONAL:
            parts.append(f"SELECT 'fact_investment', '{f.name}', 'not_null', "
                         f"count(*) - count({f.name}) FROM ({fact})")
    parts.append(f"SELECT 'fact_investment', 'fact_id', 'unique', (SELECT count(*) FROM ("
                 f"SELECT fact_id FROM ({fact}) GROUP BY fact_id HAVING count(*) > 1))")
    for c, dim in FACT_FOREIGN_KEYS.items():
        key = DIMENSION_KEYS[dim][0]
        parts.append(f"SELECT 'fact_investment', '{c}', 'foreign_key', count(*) FROM ({fact}) f "
                     f"WHERE f.{c} IS NOT NULL AND f.{c} NOT IN (SELECT {key} FROM ({source[dim]}))")
    return "\nUNION ALL ".join(parts)


MART_INTEGRITY_REPORT_SQL = _integrity_sql()


APPROX_TOP_ENTITIES_SQL = _with_view("""
      SELECT entity, count(*) AS facts FROM star GROUP BY entity
      HAVING count(*) >= 0.01 * (SELECT count(*) FROM star)""")

KPI_VARIATION_PCT_SQL = f"SELECT variation_pct FROM ({KPI_TOTALS_SQL})"

SHARE_OF_TOTAL_SQL = f"SELECT gov_level, pct FROM ({AMOUNT_BY_LEVEL_SQL})"

SURROGATE_KEYS_SQL = "WITH " + STAGED + """
      SELECT src_file, src_row, row_number() OVER (ORDER BY src_file, src_row) AS fact_id
      FROM staged WHERE registered_on IS NOT NULL"""


def _rule(rule: str) -> str:
    return f"SELECT * FROM ({MART_INTEGRITY_REPORT_SQL}) WHERE rule = '{rule}'"


DIM_FROM_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT 'dim_{c}' AS dimension, {c} AS value, {c}_id AS id FROM ({sql})"
    for c, sql in (("sector", DIM_SECTOR_SQL), ("entity", DIM_ENTITY_SQL),
                   ("status", DIM_STATUS_SQL), ("executing_unit", DIM_EXECUTING_UNIT_SQL)))

DASHBOARD_PANELS_SQL = f"""
      SELECT selection_id, 'kpi' AS panel, member, NULL::INT AS rank, value, NULL::DOUBLE AS value2
      FROM (SELECT selection_id, facts::DOUBLE AS facts, approved::DOUBLE AS approved,
              cost::DOUBLE AS cost, beneficiaries::DOUBLE AS beneficiaries, variation_pct
            FROM ({DASHBOARD_KPIS_SQL}))
      UNPIVOT (value FOR member IN (facts, approved, cost, beneficiaries, variation_pct))
      UNION ALL SELECT * FROM ({DASHBOARD_CHARTS_SQL})"""


DASHBOARD_REQUEST_SQL = f"""
      WITH dashboard_selections AS (
        SELECT 0::BIGINT AS selection_id, ['VIAS Y CONECTIVIDAD', 'AGUA Y SANEAMIENTO', 'SALUD PUBLICA'] AS sectors,
          ['GOBIERNO LOCAL', 'GOBIERNO REGIONAL'] AS gov_levels, ['ACTIVO'] AS statuses, NULL::VARCHAR[] AS entities,
          DATE '2010-01-01' AS start_date, DATE '2020-12-31' AS end_date),
      k AS (SELECT * FROM ({DASHBOARD_KPIS_SQL}))
      SELECT 'kpi' AS panel, m.member, NULL::INT AS rank, m.value, NULL::DOUBLE AS value2, m.label
      FROM (SELECT unnest([
        {{'member': 'facts', 'value': facts::DOUBLE, 'label': facts_label}},
        {{'member': 'approved', 'value': approved::DOUBLE, 'label': approved_label}},
        {{'member': 'cost', 'value': cost::DOUBLE, 'label': cost_label}},
        {{'member': 'beneficiaries', 'value': beneficiaries::DOUBLE, 'label': beneficiaries_label}},
        {{'member': 'variation_pct', 'value': variation_pct, 'label': variation_label}}]) AS m FROM k)
      UNION ALL SELECT panel, member, rank, value, value2, NULL FROM ({DASHBOARD_CHARTS_SQL})"""

RESERVE_ADEQUACY_SQL = _with_view("""
      , overruns AS (
        SELECT study_level, intervention_type, contingency_pct,
          (100 * cost_variance)::BIGINT * 100.0::DOUBLE / (100 * approved_amount)::BIGINT AS overrun
        FROM star LEFT JOIN preinvestment_studies USING (project_code) WHERE approved_amount > 0),
      ranked AS (
        SELECT *, count(*) OVER (PARTITION BY study_level, intervention_type ORDER BY overrun) AS reached,
          count(*) OVER (PARTITION BY study_level, intervention_type) AS n
        FROM overruns)
      SELECT study_level, intervention_type, count(*) AS facts, count(*) FILTER (overrun > 0) AS overrun_facts,
        100.0 * count(*) FILTER (overrun <= contingency_pct) / nullif(count(contingency_pct), 0) AS covered_pct,
        min(overrun) FILTER (5 * reached >= 4 * n) AS reserve_needed
      FROM ranked GROUP BY ALL""")


REPAIR_LOCATIONS_SQL = _with_view(f""", known AS (
        SELECT {_fold(_trim('department'))} AS folded, min(dept_code) AS dept_code,
          arg_min(department, dept_code) AS department FROM departments GROUP BY 1),
      fact AS (
        SELECT row_number() OVER (ORDER BY src_file, src_row) AS fact_id, geo_code, department AS own,
          {_fold('department')} AS folded, {_fold('province')} AS province, {_fold('district')} AS district
        FROM staged WHERE registered_on IS NOT NULL),
      placed AS (
        SELECT fact.*, known.department, l.department AS mart_department,
          coalesce(geo_code // 10000 = dept_code, false) AS sound
        FROM fact JOIN known USING (folded) LEFT JOIN location l USING (geo_code)),
      ranked AS (
        SELECT folded, province, district, geo_code,
          row_number() OVER (PARTITION BY folded, province, district ORDER BY count(*) DESC, geo_code) AS place
        FROM placed WHERE sound GROUP BY folded, province, district, geo_code)
      SELECT fact_id, p.geo_code, CASE WHEN sound THEN p.geo_code
          WHEN province NOT IN ('NO ESPECIFICADO', 'NAN') AND district NOT IN ('NO ESPECIFICADO', 'NAN')
          THEN r.geo_code END AS right_geo_code, mart_department, department
      FROM placed p LEFT JOIN (FROM ranked WHERE place = 1) r USING (folded, province, district)
      WHERE NOT sound OR mart_department IS DISTINCT FROM department""")


STATEMENTS: dict[str, str] = {
    "repair_locations": REPAIR_LOCATIONS_SQL,
    "dashboard_request": DASHBOARD_REQUEST_SQL,
    "reserve_adequacy": RESERVE_ADEQUACY_SQL,
    "dim_from_distinct": DIM_FROM_DISTINCT_SQL,
    "dashboard_panels": DASHBOARD_PANELS_SQL,
    "approx_top_entities": APPROX_TOP_ENTITIES_SQL,
    "kpi_variation_pct": KPI_VARIATION_PCT_SQL,
    "share_of_total": SHARE_OF_TOTAL_SQL,
    "surrogate_keys": SURROGATE_KEYS_SQL,
    "check_not_null": _rule("not_null"),
    "check_unique": _rule("unique"),
    "check_foreign_keys": _rule("foreign_key"),
    "reload_mart": LOAD_MART_SQL,
    "load_metrics": LOAD_MART_SQL,
    "export_jdbc": EXPORT_MART_JDBC_SQL,
    "read_jdbc": BUILD_FACT_SQL,
    "filter_options": DASHBOARD_FILTER_OPTIONS_SQL,
    "mart_integrity_report": MART_INTEGRITY_REPORT_SQL,
    "export_mart_jdbc": EXPORT_MART_JDBC_SQL,
    "department_components": DEPARTMENT_COMPONENTS_SQL,
    "clean_source": CLEAN_SOURCE_SQL,
    "star_view": STAR_VIEW_SQL,
    "entity_levels": ENTITY_LEVELS_SQL,
    "name_types": NAME_TYPES_SQL,
    "zone_concentration": ZONE_CONCENTRATION_SQL,
    "sector_share": SECTOR_SHARE_SQL,
    "overrun_by_sector": OVERRUN_BY_SECTOR_SQL,
    "peak_year_geography": PEAK_YEAR_GEOGRAPHY_SQL,
    "per_capita_investment": PER_CAPITA_INVESTMENT_SQL,
    "capital_gap_by_year": CAPITAL_GAP_BY_YEAR_SQL,
    "basic_services_share": BASIC_SERVICES_SHARE_SQL,
    "days_to_approval": DAYS_TO_APPROVAL_SQL,
    "investment_cube": INVESTMENT_CUBE_SQL,
    "level_by_department": LEVEL_BY_DEPARTMENT_SQL,
    "dim_sector": DIM_SECTOR_SQL,
    "dim_entity": DIM_ENTITY_SQL,
    "dim_status": DIM_STATUS_SQL,
    "dim_executing_unit": DIM_EXECUTING_UNIT_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_project": DIM_PROJECT_SQL,
    "dim_date": DIM_DATE_SQL,
    "audit_log": AUDIT_LOG_SQL,
    "check_limits": CHECK_LIMITS_SQL,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS_SQL,
    "duplicate_source_rows": DUPLICATE_SOURCE_ROWS_SQL,
    "date_parse_failures": DATE_PARSE_FAILURES_SQL,
    "geo_code_conflicts": GEO_CODE_CONFLICTS_SQL,
    "multiregional_projects": MULTIREGIONAL_PROJECTS_SQL,
    "monthly_registrations": MONTHLY_REGISTRATIONS_SQL,
    "top_overrun_projects": TOP_OVERRUN_PROJECTS_SQL,
    "executing_unit_summary": EXECUTING_UNIT_SUMMARY_SQL,
    "status_by_year": STATUS_BY_YEAR_SQL,
    "cost_per_beneficiary": COST_PER_BENEFICIARY_SQL,
    "approval_lag_median": APPROVAL_LAG_MEDIAN_SQL,
    "yearly_growth": YEARLY_GROWTH_SQL,
    "cumulative_amount_by_department": CUMULATIVE_AMOUNT_BY_DEPARTMENT_SQL,
    "department_rank_by_year": DEPARTMENT_RANK_BY_YEAR_SQL,
    "sector_concentration_hhi": SECTOR_CONCENTRATION_HHI_SQL,
    "pareto_projects": PARETO_PROJECTS_SQL,
    "flag_amount_outliers": FLAG_AMOUNT_OUTLIERS_SQL,
    "dashboard_filter_options": DASHBOARD_FILTER_OPTIONS_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "kpi_totals": KPI_TOTALS_SQL,
    "amount_by_level": AMOUNT_BY_LEVEL_SQL,
    "yearly_evolution": YEARLY_EVOLUTION_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "top_sectors_by_amount": TOP_SECTORS_BY_AMOUNT_SQL,
    "top_types_by_count": TOP_TYPES_BY_COUNT_SQL,
    "top_departments_by_beneficiaries": TOP_DEPARTMENTS_BY_BENEFICIARIES_SQL,
    "top_departments_by_amount": TOP_DEPARTMENTS_BY_AMOUNT_SQL,
    "union_dates": UNION_DATES_SQL,
    "profile_columns": PROFILE_COLUMNS_SQL,
    "dim_gov_level": DIM_GOV_LEVEL_SQL,
    "dim_intervention_type": DIM_INTERVENTION_TYPE_SQL,
    "build_fact": BUILD_FACT_SQL,
    "read_mart_jdbc": READ_MART_JDBC_SQL,
    "category_distribution": CATEGORY_DISTRIBUTION_SQL,
    "load_mart": LOAD_MART_SQL,
    "stream_running_totals": STREAM_RUNNING_TOTALS_SQL,
    "stream_dedup_rows": STREAM_DEDUP_ROWS_SQL,
    "stream_late_rows": STREAM_LATE_ROWS_SQL,
    "dashboard_charts": DASHBOARD_CHARTS_SQL,
    "entity_name_variants": ENTITY_NAME_VARIANTS_SQL,
}
