"""Expected catalog results in DuckDB SQL. The network queries enumerate all pairs, so keep their input small."""

from tallymill.plans.expected import (
    entries,
    split_distinct_sql,
    parse_date_sql,
    rounded_divide_sql,
)

_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
_ADDED_DATE = parse_date_sql(
    "date_added", rf"(?i)({_MONTHS}) \d\d?, \d{{4}}", "%B %d, %Y"
)
_MOVIES = "(FROM titles WHERE type = 'Movie')"
_FROM_INDIA = "contains(lower(country), 'india')"


def _entry_counts_sql(
    source: str, column: str, entry_alias: str, count_alias: str = "total"
) -> str:
    unnest_sql = f"SELECT unnest({entries(column)}) AS {entry_alias} FROM {source}"
    return f"SELECT {entry_alias}, count(*) AS {count_alias} FROM ({unnest_sql}) GROUP BY 1"


def _top_entries_sql(source: str, column: str, entry_alias: str, k: int) -> str:
    return f"{_entry_counts_sql(source, column, entry_alias)} ORDER BY total DESC, {entry_alias} LIMIT {k}"


BY_TYPE = "SELECT type, count(*) AS total FROM titles GROUP BY ALL"
BY_GENRE = _entry_counts_sql("titles", "listed_in", "genre", "total_content")
TOP_COUNTRIES = _top_entries_sql("titles", "country", "new_country", 5)
TOP_ACTORS = _top_entries_sql(f"titles WHERE {_FROM_INDIA}", "casts", "actors", 10)
TOP_MOVIE_ACTORS = _top_entries_sql(
    f"{_MOVIES} WHERE {_FROM_INDIA}", "casts", "actors", 10
)
TOP_DIRECTORS = f"""
    SELECT director, count(*) AS total FROM (SELECT unnest({entries("director")}) AS director FROM titles)
    WHERE director <> '' GROUP BY director ORDER BY total DESC, director LIMIT 10"""

TOP_RATING = """
    SELECT type, rating, count(*) AS total_count FROM titles GROUP BY type, rating
    QUALIFY total_count = max(total_count) OVER (PARTITION BY type)"""

COUNTRY_YEAR_SHARE = f"""
    SELECT *, {rounded_divide_sql("100 * yearly_content", "sum(yearly_content) OVER ()")}::DECIMAL(5, 2)
              AS avg_content_per_year
    FROM (SELECT year({_ADDED_DATE})::INT AS year, count(*) AS yearly_content
          FROM titles WHERE country = 'India' GROUP BY ALL)
    ORDER BY 3 DESC, 1 NULLS LAST LIMIT 5"""

KEYWORD_LABELS = """
    SELECT if(regexp_matches(lower(description), 'kill|violence'), 'Bad_Content', 'Good_Content') AS category,
           count(*) AS total
    FROM titles GROUP BY ALL"""

ACTOR_MOVIE_COUNTS = f"""
    SELECT actor, count(DISTINCT show_id) AS movies,
           count(DISTINCT show_id) FILTER (release_year > 2015) AS recent_movies,
           count(DISTINCT show_id) FILTER ({_FROM_INDIA}) AS country_movies
    FROM (SELECT *, unnest({split_distinct_sql("casts")}) AS actor FROM {_MOVIES}) GROUP BY actor"""

GENRE_TREND = f"""
    WITH dated AS (SELECT listed_in, year({_ADDED_DATE})::INT AS added_year FROM titles WHERE added_year IS NOT NULL),
    cells AS (
        SELECT genre, added_year, count(*) AS added
        FROM (SELECT added_year, unnest({split_distinct_sql("listed_in")}) AS genre FROM dated) GROUP BY ALL)
    SELECT c.*, c.added / (SELECT count(*) FROM dated WHERE dated.added_year = c.added_year) AS year_share,
           c.added - coalesce(earlier.added, 0) AS yearly_change,
           (sum(c.added) OVER (PARTITION BY c.genre ORDER BY c.added_year))::BIGINT AS running_total
    FROM cells c LEFT JOIN cells earlier ON earlier.genre = c.genre AND earlier.added_year = c.added_year - 1"""

LIST_ENTRIES = " UNION ALL ".join(f"""
    SELECT show_id, '{field}' AS field, generate_subscripts({entries(field)}, 1)::INT AS position,
           unnest({entries(field)}) AS entry
    FROM titles""" for field in ("director", "casts", "country", "listed_in"))

MOVIES_OF_YEAR = f"SELECT title, release_year FROM {_MOVIES} WHERE release_year = 2020"
ADDED_RECENTLY = f"SELECT type, title, date_added FROM titles WHERE {_ADDED_DATE} >= DATE '2020-01-15'"
BY_DIRECTOR = "SELECT type, title, director FROM titles WHERE contains(lower(director), 'orvane quilleth')"
IN_GENRE = f"SELECT type, title, listed_in FROM {_MOVIES} WHERE contains(lower(listed_in), 'documentaries')"
WITHOUT_DIRECTOR = "FROM titles WHERE director IS NULL"
ACTOR_RECENT = (
    "FROM titles WHERE contains(lower(casts), 'tavrin belmosk') AND release_year > 2015"
)
ACTOR_RECENT_MOVIE_COUNT = (
    f"SELECT count(DISTINCT show_id) AS movies {ACTOR_RECENT} AND type = 'Movie'"
)

LONG_SERIES = r"""
    SELECT type, title, duration FROM titles
    WHERE type = 'TV Show' AND try_cast(regexp_extract(duration, '^(\d+)( |$)', 1) AS DOUBLE) > 5"""

LONGEST_MOVIE = rf"""
    SELECT 'text' AS basis, type, title, duration FROM titles
    QUALIFY duration = max(duration) OVER () AND type = 'Movie'
    UNION ALL
    SELECT 'minutes', type, title, duration FROM {_MOVIES} WHERE regexp_full_match(duration, '\d+ min')
    QUALIFY rank() OVER (ORDER BY try_cast(duration[:-5] AS HUGEINT) DESC) = 1"""

PUBLISHED_TITLES = """
    FROM main.titles
    WHERE greatest(length(show_id) - 10, length(type) - 10, length(title) - 150, length(director) - 250,
                   length(casts) - 1000, length(country) - 150, length(date_added) - 50, length(rating) - 10,
                   length(duration) - 15, length(listed_in) - 100, length(description) - 250, 0) = 0"""

CATALOG_RUN = f"""
    WITH titles AS MATERIALIZED ({PUBLISHED_TITLES})
    SELECT 'loaded' AS output_name, count(*) AS row_count FROM titles
    UNION ALL SELECT 'rejected', count(*) - (SELECT count(*) FROM titles) FROM main.titles
""" + "".join(
    f" UNION ALL SELECT 'titles_{name}', count(*) FROM ({query})"
    for name, query in {
        "by_type": BY_TYPE,
        "top_rating": TOP_RATING,
        "movies_of_year": MOVIES_OF_YEAR,
        "top_countries": TOP_COUNTRIES,
        "longest_movie": LONGEST_MOVIE,
        "added_recently": ADDED_RECENTLY,
        "by_director": BY_DIRECTOR,
        "long_series": LONG_SERIES,
        "by_genre": BY_GENRE,
        "country_year_share": COUNTRY_YEAR_SHARE,
        "in_genre": IN_GENRE,
        "without_director": WITHOUT_DIRECTOR,
        "actor_recent": ACTOR_RECENT,
        "top_actors": TOP_ACTORS,
        "keyword_labels": KEYWORD_LABELS,
    }.items()
)

SIMILAR_CASTS = f"""
    WITH credits AS (
        SELECT *, count(*) OVER (PARTITION BY show_id) AS size
        FROM (SELECT DISTINCT show_id, unnest({split_distinct_sql("casts")}) AS actor FROM titles))
    SELECT a.show_id AS show_id_a, b.show_id AS show_id_b, count(*)::INT AS shared_actors,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM credits a JOIN credits b ON a.actor = b.actor AND a.show_id < b.show_id
    GROUP BY a.show_id, b.show_id, a.size, b.size HAVING shared_actors >= 3 AND similarity >= 0.5"""

_CO_STARS = f"""
    SELECT DISTINCT actor, unnest(actors) AS partner
    FROM (SELECT unnest(actors) AS actor, actors FROM (SELECT {split_distinct_sql("casts")} AS actors FROM titles))"""

CAST_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED ({_CO_STARS}),
    labels(actor, group_name) USING KEY (actor) AS (
        SELECT actor, min(partner) FROM links GROUP BY actor
        UNION ALL
        SELECT links.partner, min(changed.group_name)
        FROM labels changed JOIN links USING (actor) JOIN recurring.labels known ON known.actor = links.partner
        WHERE changed.group_name < known.group_name GROUP BY links.partner)
    SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM labels"""

ACTOR_DISTANCE = f"""
    WITH RECURSIVE links AS MATERIALIZED ({_CO_STARS}),
    reached(actor, distance) USING KEY (actor) AS (
        SELECT DISTINCT actor, 0 FROM links WHERE actor = 'Tavrin Belmosk'
        UNION ALL
        SELECT DISTINCT partner, distance + 1 FROM reached JOIN links USING (actor)
        WHERE partner NOT IN (SELECT actor FROM recurring.reached))
    SELECT DISTINCT actor, distance FROM links LEFT JOIN reached USING (actor)"""

MENTIONING = "SELECT show_id, description FROM titles WHERE contains(lower(description), 'violence')"
NEWEST_RELEASES = "SELECT show_id, title, release_year FROM titles QUALIFY release_year = max(release_year) OVER ()"

COUNTRY_RATING_SHARES = f"""
    SELECT rating, count(*) AS total, {rounded_divide_sql("100 * total", "sum(total) OVER ()")} AS percentage
    FROM titles WHERE country = 'India' GROUP BY rating"""

RATING_RANKS = """
    SELECT type, rating, count(*) AS total, (rank() OVER (PARTITION BY type ORDER BY total DESC))::INT AS place
    FROM titles GROUP BY type, rating"""

TOP_GENRES_PER_TYPE = f"""
    SELECT type, genre, count(*) AS total, (rank() OVER (PARTITION BY type ORDER BY total DESC))::INT AS place
    FROM (SELECT type, unnest({entries("listed_in")}) AS genre FROM titles) GROUP BY type, genre QUALIFY place <= 3"""

TITLE_COUNTRIES = f"SELECT show_id, unnest({entries('country')}) AS country FROM titles"
CAST_SIZES = f"SELECT coalesce(len({entries('casts')}), 0)::INT AS entries, count(*) AS total FROM titles GROUP BY 1"

DURATION_PARTS = """
    SELECT show_id, regexp_extract(duration, '^[^ ]*') AS amount, regexp_extract(duration, ' ([^ ]*)', 1) AS unit
    FROM titles"""

DURATION_RANGES = r"""
    SELECT parts.unit, min(parts.amount::DECIMAL(20, 2)) AS shortest, max(parts.amount::DECIMAL(20, 2)) AS longest
    FROM (SELECT regexp_extract(lower(duration), '^ *(\d+(?:\.\d+)?) +([^ ]+?)s?(?: |$)', ['amount', 'unit']) AS parts
          FROM titles)
    WHERE try_cast(parts.amount AS DECIMAL(20, 2)) IS NOT NULL GROUP BY 1"""

ADDED_DATES = f"SELECT show_id, date_added, {_ADDED_DATE} AS added_on FROM titles"

ADDED_LAST_YEAR = f"""
    SELECT type, count(*) AS total FROM titles
    WHERE {_ADDED_DATE} BETWEEN DATE '2024-01-15' AND DATE '2025-01-15' GROUP BY type"""
