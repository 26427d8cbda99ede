"""DuckDB reference queries that compute the expected results of the layoffs jobs."""

from tallymill.plans.expected import folded, parse_date_sql, trimmed
from tallymill.sources.schemas import SCHEMAS

_COMPANY = trimmed("company")
_UNIFIED_INDUSTRY = "if(starts_with(lower(industry), 'crypto'), 'Crypto', industry)"
_INDUSTRY = f"nullif({_UNIFIED_INDUSTRY}, '')"
_COUNTRY = (
    "if(starts_with(lower(country), 'united states'), rtrim(country, '.'), country)"
)
_DAY = parse_date_sql("date", r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")
_SHARE = rf"""try_cast(regexp_extract({trimmed("percentage_laid_off")}, '^\d+(\.\d+)?$') AS DOUBLE)"""
_MEASURED = "coalesce(total_laid_off::TEXT, percentage_laid_off) IS NOT NULL"
_PEOPLE = "sum(total_laid_off)::BIGINT"

DEDUPLICATED = "SELECT DISTINCT * FROM layoffs"

_STANDARD = f"""(
    SELECT * REPLACE ({_COMPANY} AS company, {_INDUSTRY} AS industry, {_COUNTRY} AS country, {_DAY} AS date)
    FROM ({DEDUPLICATED}))"""


def _fill_nulls_sql(relation: str, column: str) -> str:
    fill_value = f"if(company IS NULL, NULL, min({column}) OVER (PARTITION BY company))"
    return f"SELECT * REPLACE (coalesce({column}, {fill_value}) AS {column}) FROM {relation}"


WITH_FILLED_INDUSTRY = _fill_nulls_sql(_STANDARD, "industry")
WITH_FILLED_FUNDING = _fill_nulls_sql("layoffs", "funds_raised_millions")
CLEAN = f"FROM ({WITH_FILLED_INDUSTRY}) WHERE {_MEASURED}"

_FOLDED_ROW = ", ".join(folded(f"{name}::TEXT") for name in SCHEMAS["layoffs"].names)

COLLATED_RUN = f"""
    WITH layoffs AS (
            FROM main.layoffs
            QUALIFY row_number() OVER (PARTITION BY {_FOLDED_ROW} ORDER BY {", ".join(SCHEMAS["layoffs"].names)}) = 1),
         filled AS (
            SELECT * REPLACE (coalesce(industry, if(company IS NULL, NULL, min(industry) OVER same)) AS industry)
            FROM {_STANDARD} WINDOW same AS (PARTITION BY {folded("company")})),
         totalled AS (
            SELECT *, if(date IS NULL, NULL, sum(total_laid_off) OVER same)::BIGINT AS year_total
            FROM filled WHERE {_MEASURED} WINDOW same AS (PARTITION BY {folded("company")}, year(date)))
    SELECT *, if(date IS NULL, NULL, dense_rank() OVER in_year)::INT AS ranking
    FROM totalled WINDOW in_year AS (PARTITION BY year(date) ORDER BY year_total DESC NULLS LAST)"""

NUMBERED_COPIES = """
    SELECT * EXCLUDE (copies), unnest(generate_series(1, copies))::INT AS row_num
    FROM (SELECT *, count(*) AS copies FROM layoffs GROUP BY ALL)"""

DUPLICATES = f"FROM ({NUMBERED_COPIES}) WHERE row_num >= 2"
COMPANY_ROWS = "FROM layoffs WHERE lower(company) = 'vantrolix'"

DISTINCT_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, {field} AS raw_value, {clean_expr} AS clean_value, count(*) AS row_count
    FROM layoffs GROUP BY {field}"""
    for field, clean_expr in [
        ("industry", _INDUSTRY),
        ("location", "location"),
        ("country", _COUNTRY),
    ]
)

INDUSTRY_DONORS = f"""
    WITH reports AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {_STANDARD} WHERE company IS NOT NULL)
    SELECT gap.company, donor.industry AS donor_industry, count(DISTINCT gap.id) AS missing_rows,
           count(DISTINCT donor.id) AS donor_rows, count(donor.id) AS pairs
    FROM (FROM reports WHERE industry IS NULL) gap
    LEFT JOIN (FROM reports WHERE industry IS NOT NULL) donor USING (company) GROUP BY ALL"""

UNREADABLE_DATES = f"""
    SELECT date AS date_text, count(*) AS reports FROM layoffs WHERE date IS NOT NULL AND {_DAY} IS NULL GROUP BY 1"""

MAXIMA = f"SELECT max(total_laid_off) AS max_total, max({_SHARE}) AS max_percentage FROM ({CLEAN})"
SHUTDOWNS = f"FROM ({CLEAN}) WHERE {_SHARE} = 1"


def _totals_sql(group_cols: str) -> str:
    return (
        f"SELECT {group_cols}, {_PEOPLE} AS total_laid_off FROM ({CLEAN}) GROUP BY ALL"
    )


BY_COMPANY = _totals_sql("company")
BY_DATE = _totals_sql("date AS layoff_date")
BY_YEAR = _totals_sql("year(date)::INT AS layoff_year")
BY_COMPANY_YEAR = _totals_sql("company, year(date)::INT AS layoff_year")

REPORT_RUN = f"""
    SELECT breakdown, company, layoff_date, layoff_year, total_laid_off
    FROM (SELECT 'company' AS breakdown, * FROM ({BY_COMPANY})
          UNION ALL BY NAME SELECT 'date' AS breakdown, * FROM ({BY_DATE})
          UNION ALL BY NAME SELECT 'year' AS breakdown, * FROM ({BY_YEAR})
          UNION ALL BY NAME SELECT 'company_year' AS breakdown, * FROM ({BY_COMPANY_YEAR}))"""

ROLLING_TOTAL = f"""
    SELECT strftime(date, '%Y-%m') AS month, {_PEOPLE} AS total_off,
           (sum(total_off) OVER (ORDER BY month))::BIGINT AS rolling_total
    FROM ({CLEAN}) WHERE date IS NOT NULL GROUP BY 1"""

TOP_PER_YEAR = f"""
    WITH totals AS (FROM ({BY_COMPANY_YEAR}) WHERE layoff_year IS NOT NULL)
    FROM (SELECT company, layoff_year AS years, total_laid_off,
                 (SELECT 1 + count(DISTINCT other.total_laid_off) FROM totals other
                  WHERE other.layoff_year = own.layoff_year
                    AND coalesce(other.total_laid_off > own.total_laid_off, true))::INT AS ranking
          FROM totals own)
    WHERE ranking < 6"""

BY_COMPANY_COLLATED = f"""
    SELECT min(company) AS company, count(DISTINCT company) AS spellings, count(*) AS reports,
           {_PEOPLE} AS total_laid_off
    FROM ({CLEAN}) GROUP BY lower(strip_accents(company))"""

STAGED = "FROM layoffs LIMIT 0"
LARGEST_FIRST = (
    f"{DEDUPLICATED} ORDER BY total_laid_off DESC NULLS LAST, company NULLS FIRST"
)
WITH_TRIMMED_COMPANY = f"SELECT * REPLACE ({_COMPANY} AS company) FROM layoffs"
WITH_UNIFIED_INDUSTRY = (
    f"SELECT * REPLACE ({_UNIFIED_INDUSTRY} AS industry) FROM layoffs"
)
WITH_NULL_FOR_BLANK_INDUSTRY = (
    "SELECT * REPLACE (nullif(industry, '') AS industry) FROM layoffs"
)
WITH_STANDARD_COUNTRY = f"SELECT * REPLACE ({_COUNTRY} AS country) FROM layoffs"
WITH_TYPED_DATE = f"SELECT * REPLACE ({_DAY} AS date) FROM layoffs"
MEASURED = f"FROM layoffs WHERE {_MEASURED}"
WITHOUT_SMALL_LAYOFFS = (
    "FROM layoffs WHERE total_laid_off >= 50 OR total_laid_off IS NULL"
)
SEVERE_LAYOFFS = (
    "FROM layoffs WHERE total_laid_off >= 500 AND funds_raised_millions < 100"
)
ANONYMOUS = f"SELECT * EXCLUDE (company, location) FROM ({DEDUPLICATED})"
DATE_CORRECTIONS_SHEET = (
    f"SELECT *, NULL::DATE AS corrected_date FROM ({UNREADABLE_DATES})"
)
DATE_READINGS = f"SELECT DISTINCT date, {_DAY} AS read_as FROM layoffs"
PLACES = "SELECT DISTINCT location, country FROM layoffs"
PADDED_COMPANIES = f"SELECT DISTINCT company, {_COMPANY} AS trimmed FROM layoffs WHERE company <> trimmed"
DOTTED_COUNTRIES = "SELECT DISTINCT country, rtrim(country, '.') AS stripped FROM layoffs WHERE country <> stripped"

INDUSTRY_VARIANTS = f"""
    SELECT industry, count(*) AS reports FROM layoffs WHERE {_UNIFIED_INDUSTRY} = 'Crypto' GROUP BY industry"""

FILL_CANDIDATES = f"""
    SELECT company, location, date, donor_industry, donor_rows
    FROM {_STANDARD} JOIN ({INDUSTRY_DONORS}) USING (company) WHERE industry IS NULL AND donor_rows > 0"""

INDUSTRY_RANKS = f"""
    SELECT *, (dense_rank() OVER (PARTITION BY layoff_year ORDER BY total_laid_off DESC NULLS LAST))::INT AS place
    FROM ({_totals_sql("year(date)::INT AS layoff_year, industry")})"""
