"""Predict a posting's salary from its title and skills.

Seniority and skills have a multiplicative effect on pay, so the model is a ridge regression on
log salary. Title tokens are separate features, which lets the model generalise to unseen titles
that share words with known ones.

Outliers such as hourly rates and typos are not filtered by a fixed range. Instead, the model is refitted
with lower sample weights for salaries that are far from the prediction for their title and skills.
"""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    isnull,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    trim,
    when,
    xxhash64,
)

from tallymill.sources.scratch import materialize

# Hold out one in every N postings to measure the error on unseen data.
HOLDOUT_MODULUS = 5

# A salary that differs from its prediction by this factor gets a weight of 0.5 in the next fit.
OUTLIER_FACTOR = 2.0
NUM_FITS = 2

# Feature hashing bounds the model size without dropping any terms.
HASH_BUCKETS = 2**18

# A term seen in this many postings has its coefficient shrunk by half, which limits overfitting on rare skills.
RIDGE_PENALTY = 5.0


def data_split() -> Column:
    """Assign ``unpriced`` to postings without a salary, and split the rest into ``test`` and ``train`` by ID."""
    is_holdout = col("job_id") % HOLDOUT_MODULUS == 0
    return (
        when(isnull("salary_year"), "unpriced")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def _hash_features(num_buckets: int) -> Column:
    title = trim(lower(coalesce("job_title", lit(""))))
    tokens = regexp_extract_all(title, lit(r"[\p{L}\p{N}]+"), 0)
    terms = concat(
        array(concat(lit("title:"), title)),
        transform(tokens, lambda token: concat(lit("word:"), token)),
        transform("skills", lambda skill: concat(lit("skill:"), skill)),
    )
    return transform(
        terms, lambda term: pmod(xxhash64(term), lit(num_buckets)).cast("string")
    )


def estimate_salaries(
    postings: DataFrame, num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Fit the model on the ``train`` split and return every posting's ``data_split`` and ``predicted_salary``.

    All training rows with a positive salary are used. If there are none, every prediction is 1.
    """
    examples = materialize(
        postings.select(
            "job_id",
            data_split().alias("data_split"),
            "salary_year",
            _hash_features(num_buckets).alias("terms"),
        )
    )
    output_columns = ["job_id", "data_split", "salary_year"]
    train_rows = examples.filter(
        (col("data_split") == "train") & (col("salary_year") > 0)
    )
    train_count = train_rows.count()
    if not train_count:
        return examples.select(*output_columns, lit(1.0).alias("predicted_salary"))

    # Only buckets seen in training get a coefficient, and the vocabulary is large enough to hold them all.
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", binary=True, vocabSize=num_buckets
    ).fit(train_rows)
    regression = LinearRegression(
        weightCol="trust",
        regParam=RIDGE_PENALTY / train_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=50,
        tol=1e-4,
    )
    training = vectorizer.transform(train_rows).withColumn("label", log("salary_year"))
    model = regression.fit(training.withColumn("trust", lit(1.0)))
    for _ in range(1, NUM_FITS):
        residual = (col("label") - col("prediction")) / log(lit(OUTLIER_FACTOR))
        model = regression.fit(
            model.transform(training)
            .withColumn("trust", 1 / (1 + residual**2))
            .drop("prediction")
        )
    return model.transform(vectorizer.transform(examples)).select(
        *output_columns, exp("prediction").alias("predicted_salary")
    )
