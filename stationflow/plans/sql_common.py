"""Shared SQL fragments of the DuckDB statements that restate the jobs' results for tests.

Each fragment is a common table expression over the project's tables registered as
views under their names.
"""

# Silver rows of the latest write of each station-year (NULL WBAN a value of its own).
CURRENT_SILVER_CTE = """
cur AS (
  SELECT s.* FROM silver_obs s
  JOIN (SELECT STN, WBAN, YEAR, max(CREATED_AT) AS latest FROM silver_obs GROUP BY STN, WBAN, YEAR) k
    ON s.STN = k.STN AND s.WBAN IS NOT DISTINCT FROM k.WBAN AND s.YEAR = k.YEAR
   AND s.CREATED_AT = k.latest
),
valid AS (
  SELECT * FROM cur WHERE TEMP IS NOT NULL AND NOT isnan(TEMP) AND TEMP <> 9999.9
)"""

# Mean valid TEMP and day number of each station's valid dates.
VALID_DAY_CTE = """
days AS (
  SELECT STN, WBAN, YEARMODA,
         avg(TEMP) FILTER (WHERE TEMP IS NOT NULL AND NOT isnan(TEMP) AND TEMP <> 9999.9) AS value,
         datediff('day', DATE '1970-01-01',
                  CAST(try_strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') AS DATE)) AS d
  FROM cur
  WHERE YEARMODA BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') IS NOT NULL
  GROUP BY STN, WBAN, YEARMODA
)"""

# Lines of each raw file's latest landing, tokenised, with the typed date field.
CURRENT_LINES_CTE = r"""
cur_lines AS (
  SELECT r.* FROM raw_lines r
  JOIN (SELECT file_name, max(landed_at) AS latest FROM raw_lines GROUP BY file_name) k
    ON r.file_name = k.file_name AND r.landed_at = k.latest
),
tok AS (
  SELECT *, regexp_split_to_array(value, '[ \t\r\n\f]+') AS t FROM cur_lines
),
parsed AS (
  SELECT file_name, year, value, t,
         t[1] AS STN,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS INTEGER) END AS WBAN,
         CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS YEARMODA
  FROM tok
),
dated AS (SELECT * FROM parsed WHERE YEARMODA IS NOT NULL)"""
