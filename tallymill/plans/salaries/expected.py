"""Expected salary and skills results in DuckDB SQL."""

from tallymill.plans.expected import split_distinct_sql

_POSTINGS = f"(SELECT DISTINCT ON (job_id) * REPLACE ({split_distinct_sql('lower(skills)')} AS skills) FROM job_postings)"

# Divide the exact sum only once, so that equal means also compare equal as doubles.
_AVG_SALARY = "sum(salary_year)::DOUBLE / nullif(count(salary_year), 0)"

_POSTING_SKILLS = (
    f"SELECT job_title, salary_year, unnest(skills) AS skill FROM {_POSTINGS}"
)

BY_ROLE = f"SELECT job_title, {_AVG_SALARY} AS avg_salary FROM {_POSTINGS} GROUP BY 1"

RANGE_BY_ROLE = f"""
    SELECT job_title, count(*) AS postings, count(salary_year) AS salaried, {_AVG_SALARY} AS avg_salary,
           min(salary_year) AS min_salary, quantile_cont(salary_year::DOUBLE, 0.25) AS q1_salary,
           quantile_cont(salary_year::DOUBLE, 0.5) AS median_salary,
           quantile_cont(salary_year::DOUBLE, 0.75) AS q3_salary, max(salary_year) AS max_salary
    FROM {_POSTINGS} GROUP BY 1"""

_RANK = "if(avg_salary IS NULL, NULL, rank() OVER (ORDER BY avg_salary DESC NULLS LAST)) AS salary_rank"
SALARY_DASHBOARD = f"SELECT *, {_RANK} FROM ({RANGE_BY_ROLE})"
ROLE_COMPARISON = f"SELECT *, {_RANK} FROM ({BY_ROLE})"

JOB_MATCH = f"""
    SELECT job_title, count(*) AS postings,
           count(*) FILTER (list_has_any(skills, ['sql', 'r', 'dashboards'])) AS matches,
           matches / postings AS match_share, {_AVG_SALARY} AS avg_salary,
           row_number() OVER (ORDER BY match_share DESC, avg_salary DESC NULLS LAST, job_title NULLS LAST)
               AS match_rank
    FROM {_POSTINGS} GROUP BY 1"""

BY_SKILL = f"""
    SELECT skill, count(*) AS postings, count(salary_year) AS salaried, {_AVG_SALARY} AS avg_salary
    FROM ({_POSTING_SKILLS}) GROUP BY 1"""

HIGH_VALUE_SKILLS = f"""
    SELECT skill, postings, avg_salary,
           (row_number() OVER (ORDER BY avg_salary DESC NULLS LAST, skill))::INT AS pay_rank
    FROM ({BY_SKILL} ORDER BY postings DESC, skill LIMIT 10)"""

_ROLE_SKILL_STATS = f"""(
    SELECT job_title, skill, count(*) AS postings, {_AVG_SALARY} AS avg_salary,
           (rank() OVER (PARTITION BY job_title ORDER BY postings DESC))::INT AS skill_rank
    FROM ({_POSTING_SKILLS}) GROUP BY 1, 2)"""

SKILLS_FOR_ROLE = (
    f"SELECT * EXCLUDE (avg_salary) FROM {_ROLE_SKILL_STATS} WHERE skill_rank <= 10"
)

ROLE_VS_SKILL = f"""
    SELECT cell.* EXCLUDE (skill_rank), role.avg_salary AS role_avg_salary
    FROM {_ROLE_SKILL_STATS} cell JOIN ({BY_ROLE}) role ON role.job_title IS NOT DISTINCT FROM cell.job_title"""

SKILLS_DASHBOARD = f"""
    SELECT cell.job_title, skill, cell.postings, skill_rank, cell.postings / role.postings AS demand_share,
           cell.avg_salary, role.avg_salary AS role_avg_salary, overall.avg_salary AS skill_avg_salary
    FROM {_ROLE_SKILL_STATS} cell JOIN ({BY_SKILL}) overall USING (skill)
    JOIN ({RANGE_BY_ROLE}) role ON role.job_title IS NOT DISTINCT FROM cell.job_title
    WHERE skill_rank <= 10"""

SKILL_SALARY_LISTS = f"SELECT skill, list(salary_year) FROM ({_POSTING_SKILLS}) WHERE salary_year IS NOT NULL GROUP BY 1"

DATA_SPLITS = f"""
    SELECT job_id, if(salary_year IS NULL, 'unpriced', if(job_id % 5 = 0, 'test', 'train')) AS data_split, salary_year
    FROM {_POSTINGS}"""

TITLE_BASELINE_MAE = f"""
    SELECT avg(abs(salary_year - guess)) FILTER (data_split = 'test')
    FROM (SELECT *, if(data_split = 'train', salary_year, NULL) AS known,
                 coalesce(if(job_title IS NULL, NULL, avg(known) OVER (PARTITION BY job_title)), avg(known) OVER ())
                     AS guess
          FROM ({DATA_SPLITS}) JOIN (SELECT job_id, job_title FROM {_POSTINGS}) USING (job_id))"""

LEARNING_PATH = f"""
    WITH RECURSIVE skilled AS (FROM {_POSTINGS} WHERE len(skills) > 0),
    path AS (
        SELECT 0 AS step, NULL::TEXT AS skill, 0::BIGINT AS new_postings, NULL::DOUBLE AS avg_salary,
               ['sql', 'r', 'dashboards'] AS known
        UNION ALL
        SELECT step + 1, missing[1], count(*), {_AVG_SALARY}, known || missing
        FROM (SELECT step, known, salary_year, [one FOR one IN skills IF NOT list_contains(known, one)] AS missing
              FROM path, skilled WHERE step < 10)
        WHERE len(missing) = 1 GROUP BY step, known, missing
        QUALIFY row_number() OVER (ORDER BY count(*) DESC, missing) = 1)
    SELECT step, skill, new_postings, (SELECT count(*) FROM skilled WHERE list_has_all(known, skills)) AS open_postings,
           avg_salary
    FROM path WHERE step > 0"""
