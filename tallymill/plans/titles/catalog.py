"""Catalog pipeline: validate and load the titles, then run the fifteen standard report queries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallymill.operators.constraints import max_length_rules, split_by_rules
from tallymill.operators.profiling import row_counts
from tallymill.plans.titles import counts, search
from tallymill.sources.store import TableStore

# Maximum length of each string column, in code points.
LENGTH_LIMITS = {
    "show_id": 10,
    "type": 10,
    "title": 150,
    "director": 250,
    "casts": 1000,
    "country": 150,
    "date_added": 50,
    "rating": 10,
    "duration": 15,
    "listed_in": 100,
    "description": 250,
}


@dataclass(frozen=True)
class QueryParams:
    """Parameters for the standard report queries."""

    release_year: int = 2020
    director: str = "Orvane Quilleth"
    actor: str = "Tavrin Belmosk"
    country: str = "India"
    genre: str = "Documentaries"
    flagged_words: tuple[str, ...] = ("kill", "violence")
    seasons: int = 5
    added_years: int = 5
    released_years: int = 10
    top_countries: int = 5
    top_years: int = 5
    top_actors: int = 10

    def answers(self, titles: DataFrame, as_of: date | None) -> dict[str, DataFrame]:
        """Return the result of each query, keyed by output table name."""
        return {
            "titles_by_type": counts.by_type(titles),
            "titles_top_rating": counts.top_rating(titles),
            "titles_movies_of_year": search.movies_of_year(titles, self.release_year),
            "titles_top_countries": counts.top_countries(titles, self.top_countries),
            "titles_longest_movie": search.find_longest_movies(titles),
            "titles_added_recently": search.added_recently(
                titles, self.added_years, as_of
            ),
            "titles_by_director": search.by_director(titles, self.director),
            "titles_long_series": search.long_series(titles, self.seasons),
            "titles_by_genre": counts.by_genre(titles),
            "titles_country_year_share": counts.country_year_share(
                titles, self.country, self.top_years
            ),
            "titles_in_genre": search.filter_movies_by_genre(titles, self.genre),
            "titles_without_director": search.without_director(titles),
            "titles_actor_recent": search.filter_recent_by_actor(
                titles, self.actor, self.released_years, as_of
            ),
            "titles_top_actors": counts.top_actors(
                titles, self.country, self.top_actors
            ),
            "titles_keyword_labels": counts.keyword_labels(titles, self.flagged_words),
        }


def load_titles(titles: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Validate column lengths, then write and return the valid rows and the rejected rows with their violations."""
    valid, rejected = split_by_rules(titles, max_length_rules(LENGTH_LIMITS))
    tables = store.write_all({"titles": valid, "rejected_titles": rejected})
    return tables["titles"], tables["rejected_titles"]


def run_catalog(
    titles: DataFrame,
    store: TableStore,
    as_of: date | None = None,
    params: QueryParams = QueryParams(),
) -> DataFrame:
    """Load the titles, write the query results, and return the row count of every output."""
    loaded, rejected = load_titles(titles, store)
    outputs = {
        "loaded": loaded,
        "rejected": rejected,
        **store.write_all(params.answers(loaded, as_of)),
    }
    return row_counts(outputs, "output_name")
