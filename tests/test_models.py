"""Test approximate aggregates against exact results, and models against holdout data and naive baselines."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tallymill.plans.cafe import queries as cafe
from tallymill.plans.cafe.expected import ACTUAL_DAILY_UNITS, MEAN_DAILY_UNITS
from tallymill.plans.cafe.forecast import forecast_demand
from tallymill.plans.layoffs import companies
from tallymill.plans.layoffs import queries as layoffs
from tallymill.plans.salaries import queries as salaries
from tallymill.plans.salaries.expected import (
    DATA_SPLITS,
    SKILL_SALARY_LISTS,
    TITLE_BASELINE_MAE,
)
from tallymill.plans.salaries.model import estimate_salaries
from tallymill.plans.salaries.postings import postings
from tallymill.plans.sales import queries as sales
from tallymill.plans.sales.clusters import cluster_customers
from tallymill.plans.sales.expected import (
    BASKETS,
    CUSTOMER_BEHAVIOUR,
    EXACT_PERIOD_COUNTS,
)
from tallymill.plans.sales.offers import recommend_products
from tallymill.plans.titles import network, related
from tallymill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    connect_duckdb,
    make_df,
    sample_dir,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_dir("sf0.1") if request.param == "sample" else awkward_dir


def fetch_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        period: metrics
        for period, *metrics in fetch_rows(data_dir, EXACT_PERIOD_COUNTS)
    }
    estimates = sales.customers_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (period, metrics[0]) for period, metrics in exact.items()
    )
    for period, _, *counts in estimates:
        assert counts == pytest.approx(exact[period][1:], rel=0.05)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = {
        skill: np.array(values)
        for skill, values in fetch_rows(data_dir, SKILL_SALARY_LISTS)
    }
    estimates = salaries.quartiles_approx(spark, data_dir).collect()
    assert sorted(row.skill for row in estimates) == sorted(exact)
    for skill, count, min_salary, *quartiles, max_salary in estimates:
        values = exact[skill]
        assert (count, min_salary, max_salary) == (
            len(values),
            values.min(),
            values.max(),
        )
        for prob, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert estimate in values
            assert (values < estimate).mean() <= prob + 0.01 and (
                values <= estimate
            ).mean() >= prob - 0.01


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clustering_converges_with_low_within_cluster_variance(spark, scale):
    pdf = sales.customer_clusters(spark, sample_dir(scale)).toPandas()
    features = np.column_stack(
        [
            pdf.recency_days,
            np.log1p(pdf.orders),
            np.log1p(pdf.total_sales.clip(lower=0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [features[pdf.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster_id].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.95


def test_customer_cluster_features_match_sql(spark, awkward_dir):
    clustered_df = sales.customer_clusters(spark, awkward_dir)
    assert_matches_sql(clustered_df.drop("cluster_id"), awkward_dir, CUSTOMER_BEHAVIOUR)


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, 900]])
def test_identical_customers_share_a_cluster_on_small_inputs(spark, amounts):
    rows = [
        {"customer_key": key, "order_date": date(2024, 1, 1), "sales_amount": amount}
        for key, amount in enumerate(amounts)
    ]
    clustered_df = cluster_customers(make_df(spark, "fact_sales", rows))
    assert len(
        collect_multiset(clustered_df.select("total_sales", "cluster_id"))
    ) == len(set(amounts))


def fetch_baskets(data_dir, later):
    return {
        customer: set(products)
        for is_later, customer, products in fetch_rows(data_dir, BASKETS)
        if is_later == later
    }


def validate_recommendations(result_df, history):
    catalogue = set().union(*history.values())
    recs = defaultdict(list)
    for customer, rank, product in sorted(result_df.collect()):
        recs[customer].append(product)
        assert rank == len(recs[customer])
    assert set(recs) <= set(history)
    for customer, basket in history.items():
        assert (
            len(recs[customer])
            == len(set(recs[customer]))
            == min(5, len(catalogue) - len(basket))
        )
        assert all(
            product in catalogue and product not in basket for product in recs[customer]
        )
    return recs


def test_recommendations_beat_popularity_baseline_on_holdout_purchases(spark):
    data_dir = sample_dir("sf0.1")
    history = fetch_baskets(data_dir, later=False)
    holdout = fetch_baskets(data_dir, later=True)
    recs = validate_recommendations(
        sales.product_recommendations(spark, data_dir), history
    )
    buyer_counts = Counter(product for basket in history.values() for product in basket)
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        key: list(islice((p for p in bestsellers if p not in basket), 5))
        for key, basket in history.items()
    }

    def count_hits(recommended):
        return sum(
            not holdout.get(customer, set()).isdisjoint(products)
            for customer, products in recommended.items()
        )

    assert count_hits(recs) >= 1.3 * count_hits(baseline)


def test_recommendations_are_complete_when_few_unpurchased_products_remain(spark):
    history = {
        1: set(range(40)),
        2: set(range(38)),
        3: set(range(34)),
        4: {39},
        -5: {0, 1},
    }
    pairs = [
        (customer, product)
        for customer, basket in history.items()
        for product in basket
    ]
    validate_recommendations(
        recommend_products(
            spark.createDataFrame(pairs, "customer_key long, product_key long")
        ),
        history,
    )


def test_recommendations_are_valid_on_edge_case_data(spark, awkward_dir):
    validate_recommendations(
        sales.product_recommendations(spark, awkward_dir),
        fetch_baskets(awkward_dir, later=False),
    )


def test_salary_model_beats_job_title_mean_baseline(spark):
    data_dir = sample_dir("sf0.1")
    [(baseline_mae,)] = fetch_rows(data_dir, TITLE_BASELINE_MAE)
    test_df = salaries.salary_model(spark, data_dir).filter("data_split = 'test'")
    assert (
        test_df.agg(avg(F.abs(col("salary_year") - col("predicted_salary")))).first()[0]
        < 0.9 * baseline_mae
    )


def test_salary_model_predicts_a_positive_salary_for_every_posting(spark, awkward_dir):
    predictions_df = salaries.salary_model(spark, awkward_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_salary"), awkward_dir, DATA_SPLITS
    )
    assert all(0 < row.predicted_salary < math.inf for row in predictions_df.collect())


def test_salary_predictions_ignore_holdout_labels_and_skill_formatting(spark):
    def predict_salaries(holdout_salary):
        rows = [
            {
                "job_id": 1,
                "job_title": "Analyst",
                "skills": "sql, r",
                "salary_year": 60_000,
            },
            {
                "job_id": 2,
                "job_title": "Engineer",
                "skills": "java",
                "salary_year": 120_000,
            },
            {
                "job_id": 5,
                "job_title": "Analyst",
                "skills": "R,SQL,, r",
                "salary_year": holdout_salary,
            },
            {"job_id": 6},
        ]
        predictions_df = estimate_salaries(
            postings(make_df(spark, "job_postings", rows))
        )
        return {row.job_id: row.predicted_salary for row in predictions_df.collect()}

    predictions = predict_salaries(50_000)
    assert predictions == pytest.approx(predict_salaries(250_000))
    assert predictions[1] == predictions[5] < predictions[2]


def test_forecast_beats_store_mean_baseline(spark):
    data_dir = sample_dir("sf0.1")
    store_means = dict(fetch_rows(data_dir, MEAN_DAILY_UNITS))
    rows = cafe.demand_forecast(spark, data_dir).collect()
    total_abs_error = sum(abs(row.actual_units - row.forecast_units) for row in rows)
    assert total_abs_error < 0.75 * sum(
        abs(row.actual_units - store_means[row.store_location]) for row in rows
    )


def test_forecast_covers_every_store_with_history(spark, data_dir):
    forecast_df = cafe.demand_forecast(spark, data_dir)
    assert_matches_sql(forecast_df.drop("forecast_units"), data_dir, ACTUAL_DAILY_UNITS)
    assert all(0 <= row.forecast_units < math.inf for row in forecast_df.collect())


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_sales(spark):
    start = datetime(2024, 6, 3)
    sales_rows = [
        {
            "store_location": "Quay",
            "sold_at": start + timedelta(day),
            "quantity": day % 7 if day < 0 else 999,
        }
        for day in range(-69, 7)
        if day % 7
    ]
    rows = (
        forecast_demand(make_df(spark, "cafe_sales", sales_rows), start.date(), days=7)
        .orderBy("sale_date")
        .collect()
    )
    assert [row.forecast_units for row in rows] == pytest.approx(range(7))


def test_forecast_is_unaffected_by_a_single_old_sale(spark):
    start = datetime(2024, 6, 3)
    sales_rows = [
        {"store_location": "Quay", "sold_at": start - timedelta(day), "quantity": 50}
        for day in range(1, 71)
    ]
    sales_rows.append(
        {"store_location": "Quay", "sold_at": datetime(2014, 1, 1), "quantity": 1}
    )
    rows = forecast_demand(
        make_df(spark, "cafe_sales", sales_rows), start.date(), days=7
    ).collect()
    assert [row.forecast_units for row in rows] == pytest.approx([50] * 7, rel=1e-4)


def test_salary_model_fits_a_role_at_ten_times_the_median_despite_outliers(spark):
    samples = (
        [("Clerk", 40_000)] * 700
        + [("Surgeon", 400_000)] * 300
        + [("Clerk", 20), ("Surgeon", 9_999_999)] * 20
    )
    rows = [
        {"job_id": i, "job_title": title, "salary_year": salary}
        for i, (title, salary) in enumerate(samples)
    ]
    result_df = estimate_salaries(
        postings(make_df(spark, "job_postings", rows))
    ).filter("job_id IN (0, 700)")
    assert sorted(row.predicted_salary for row in result_df.collect()) == pytest.approx(
        [40_000, 400_000], rel=0.05
    )


def test_related_titles_are_scored_by_cosine_similarity_over_all_features(
    spark, awkward_dir
):
    titles_df = read_table(spark, awkward_dir, "titles")
    features = related.extract_title_features(titles_df).collect()
    num_titles = len({row.show_id for row in features})
    doc_freq = Counter(row.trait for row in features)
    vectors = defaultdict(dict)
    for show_id, feature, kind in features:
        vectors[show_id][feature] = related.FEATURE_TYPE_WEIGHTS[kind] * math.log1p(
            num_titles / doc_freq[feature]
        )

    def cosine_similarity(left, right):
        dot_product = sum(
            weight * right.get(feature, 0) for feature, weight in left.items()
        )
        return dot_product / math.hypot(*left.values()) / math.hypot(*right.values())

    actual = defaultdict(list)
    for show_id, rank, related_id, score, feature in sorted(
        related.find_related_titles(titles_df).collect()
    ):
        actual[show_id].append(score)
        assert rank == len(actual[show_id]) and score == pytest.approx(
            cosine_similarity(vectors[show_id], vectors[related_id])
        )
        assert vectors[related_id][feature] == max(
            vectors[show_id].get(key, 0) for key in vectors[related_id]
        )
    top_scores = [
        sorted(cosine_similarity(a, b) for b in vectors.values())[-6:-1]
        for a in vectors.values()
    ]
    assert all(scores == sorted(scores, reverse=True) for scores in actual.values())
    assert sum(map(sum, actual.values())) > 0.97 * sum(map(sum, top_scores))


def test_related_titles_match_brute_force_top_k_with_frequent_features(spark):
    rng = random.Random(0)

    def sample_tokens(prefix, count, vocab_size):
        return ", ".join(f"{prefix}{i}" for i in rng.sample(range(vocab_size), count))

    rows = [
        {
            "director": sample_tokens("d", 1, 5),
            "casts": sample_tokens("a", i % 4, 9),
            "description": sample_tokens("w", 4, 20),
        }
        for i in range(250)
    ]
    rows += (
        [rows[0]] * 20
        + [{"description": "w1"}] * 10
        + [{"description": "pair"}] * 2
        + [{"description": "alone"}]
    )
    titles_df = make_df(
        spark, "titles", [{"show_id": f"{i:03}", **row} for i, row in enumerate(rows)]
    )
    features = related.extract_title_features(titles_df).collect()
    doc_freq = Counter(row.trait for row in features)
    vectors = np.zeros((len(rows), len(doc_freq)))
    for show_id, feature, kind in features:
        weight = related.FEATURE_TYPE_WEIGHTS[kind] * math.log1p(
            len(rows) / doc_freq[feature]
        )
        vectors[int(show_id), list(doc_freq).index(feature)] = weight
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity_matrix = (vectors @ vectors.T - np.eye(len(rows))).round(12)
    expected = {
        (f"{show_idx:03}", rank, f"{related_idx:03}")
        for show_idx, scores in enumerate(similarity_matrix)
        for rank, related_idx in enumerate(np.argsort(-scores, stable=True)[:5], 1)
        if scores[related_idx] > 0
    }
    assert {
        row[:3] for row in related.find_related_titles(titles_df).collect()
    } == expected


def test_related_titles_are_exact_across_batches_without_materializing_candidates(
    spark, monkeypatch
):
    rng = random.Random(1)
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        written_row_counts.append(
            spark.read.schema(writer._df.schema).parquet(path).count()
        )

    def sample_tokens(prefix, count, vocab_size):
        return ", ".join(f"{prefix}{i}" for i in rng.sample(range(vocab_size), count))

    rows = [
        {
            "casts": sample_tokens("a", i % 3, 2000),
            "listed_in": sample_tokens("g", 1, 2),
            "description": sample_tokens("w", 6, 16),
        }
        for i in range(1200)
    ]
    rows += [
        {"listed_in": "g0", "description": sample_tokens("w", 6, 16)}
        for _ in range(600)
    ]
    titles_df = make_df(
        spark, "titles", [{"show_id": f"{i:04}", **row} for i, row in enumerate(rows)]
    )
    features = related.extract_title_features(titles_df).collect()
    doc_freq = Counter(row.trait for row in features)
    vocab = {feature: i for i, feature in enumerate(doc_freq)}
    vectors = np.zeros((len(rows), len(doc_freq)))
    for show_id, feature, kind in features:
        vectors[int(show_id), vocab[feature]] = related.FEATURE_TYPE_WEIGHTS[
            kind
        ] * math.log1p(len(rows) / doc_freq[feature])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity_matrix = (vectors @ vectors.T - np.eye(len(rows))).round(12)
    expected = [
        (f"{show_idx:04}", rank, f"{related_idx:04}")
        for show_idx, scores in enumerate(similarity_matrix)
        for rank, related_idx in enumerate(np.argsort(-scores, stable=True)[:5], 1)
    ]
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert (
        sorted(row[:3] for row in related.find_related_titles(titles_df).collect())
        == expected
    )
    assert max(written_row_counts) <= len(features)


def test_exact_feature_match_outranks_many_partial_matches(spark):
    # All people in this test are fictional.
    attributes = {"director": "Ida Marsh", "casts": "Bo Lind", "listed_in": "Westerns"}
    rows = [{"show_id": "original", **attributes}, {"show_id": "twin", **attributes}]
    rows += [
        {"show_id": f"{field} {i}", field: attributes[field]}
        for field in attributes
        for i in range(40)
    ]
    recs = related.find_related_titles(make_df(spark, "titles", rows)).collect()
    assert ("original", 1, "twin") in {row[:3] for row in recs} and len(
        recs
    ) == 5 * len(rows)


def test_related_titles_beat_popularity_baseline_on_holdout_views(spark):
    data_dir = sample_dir("sf0.1")
    viewers = defaultdict(set)
    for show_id, viewer_id in fetch_rows(
        data_dir, f"SELECT show_id, viewer_id FROM '{data_dir}/title_views.parquet'"
    ):
        viewers[show_id] |= {viewer_id} - {None}
    viewers.pop(None, None)
    pairs = collect_multiset(
        related.find_related_titles(read_table(spark, data_dir, "titles")).select(
            "show_id", "related_show_id"
        )
    )
    top_ids = sorted(viewers, key=lambda show_id: len(viewers[show_id]))[-5:]

    def audience_overlap(title_pairs):
        audiences = [
            (viewers[left], viewers[right])
            for left, right in title_pairs
            if left != right
        ]
        return np.mean(
            [len(a & b) / math.sqrt(len(a) * len(b) or 1) for a, b in audiences]
        )

    assert audience_overlap(pairs) > audience_overlap(
        {(show_id, top_id) for show_id, _ in pairs for top_id in top_ids}
    )


def test_related_titles_include_sequels(spark):
    titles_df = read_table(spark, sample_dir("sf0.01"), "titles")
    sequels = set(
        collect_multiset(
            network.find_similar_casts(titles_df)
            .filter("similarity >= 0.8")
            .select("show_id_a", "show_id_b")
        )
    )
    recs = set(
        collect_multiset(
            related.find_related_titles(titles_df).select("show_id", "related_show_id")
        )
    )
    assert len(sequels & recs) >= 0.9 * len(sequels) > 0


def test_entity_resolution_is_transitive_and_requires_supporting_attributes(spark):
    # All companies in this test are fictional.
    variants = ["Brightloom"] * 3 + [
        "BRÏGHTLOOM, Inc.",
        "Brightlom",
        "Birghtlom Ltd",
        "Bright-Loom\t",
    ]
    non_matches = [
        "Brightloom Labs",
        "Depot 1234",
        "Depot 1235",
        "Zola",
        "Zula",
        "Inc",
        "?",
        "!",
        "",
        None,
    ]
    rows = [
        {"company": name, "location": "Port", "total_laid_off": 1}
        for name in variants + non_matches
    ]
    rows.append({"company": "Brightroom", "location": "Hills", "total_laid_off": 1})
    layoffs_df = make_df(spark, "layoffs", rows)
    expected = dict.fromkeys(variants, "Brightloom") | {
        name: name for name in [*non_matches, "Brightroom"]
    }
    assert {
        row.spelling: row.company
        for row in companies.build_alias_map(layoffs_df).collect()
    } == expected
    assert ("Brightloom", 5, 7, 7) in collect_multiset(
        companies.resolved_totals(layoffs_df)
    )


def test_entity_resolution_is_stricter_for_short_names_and_scales_to_long_names(spark):
    # All companies in this test are fictional.
    long_name = "".join(random.Random(1).choices("abcdefgh", k=80_000))
    location_only = {"location": "Port"}
    all_attrs = {"location": "Port", "country": "Peru", "industry": "Food"}
    matches = [
        ("Kelvar", "Kelvr", location_only),
        ("Mirov", "Mirow", all_attrs),
        (long_name, long_name[1:], location_only),
    ]
    non_matches = [("Tanik", "Tanuk", location_only), ("Zola", "Zula", all_attrs)]
    rows = [
        {"company": name, **attrs}
        for canonical, typo, attrs in matches + non_matches
        for name in (canonical, canonical, typo)
    ]
    aliases = {
        row.spelling: row.company
        for row in companies.build_alias_map(make_df(spark, "layoffs", rows)).collect()
    }
    assert all(aliases[typo] == canonical for canonical, typo, _ in matches)
    assert all(aliases[typo] == typo for _, typo, _ in non_matches)


def test_entity_resolution_maps_all_synthetic_variants_to_canonical_names(spark):
    # All company names in this test are randomly generated.
    rng = random.Random(9)

    def inject_typo(name):
        pos = rng.randrange(len(name) - 1)
        head = name[:pos]
        pair = name[pos : pos + 2]
        tail = name[pos + 2 :]
        return (
            head + rng.choice([pair[::-1], pair[0], "x" + pair, "x" + pair[1]]) + tail
        )

    expected, rows = {}, []
    for _ in range(300):
        name = "".join(rng.choices("abcdeéfghijklmnop", k=12))
        misspelt = inject_typo(name)
        variants = [name] * 5 + [
            name.upper() + " Corp.",
            misspelt,
            inject_typo(misspelt) + ", LLC",
        ]
        expected |= dict.fromkeys(variants, name)
        rows += [
            {"company": variant, "industry": "Food", "country": "Peru"}
            for variant in variants
        ]
    assert {
        row.spelling: row.company
        for row in companies.build_alias_map(make_df(spark, "layoffs", rows)).collect()
    } == expected


def test_entity_resolution_preserves_totals(spark, data_dir):
    def compute_totals(job):
        return (
            job(spark, data_dir)
            .agg(F.count("*"), *map(F.sum, ["spellings", "reports", "total_laid_off"]))
            .first()
        )

    resolved = compute_totals(layoffs.company_resolution)
    collated = compute_totals(layoffs.by_company_collated)
    assert resolved[0] < collated[0] and resolved[1:] == collated[1:]
