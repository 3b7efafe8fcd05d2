"""Price sensitivity estimated from the randomised offers of a pricing experiment.

It cannot be estimated from sold legs, because historical fares are confounded by demand.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.dates import start_of_day_literal
from tallyglass.operators.effects import AdditiveModel, fit_additive_model
from tallyglass.operators.skew import salted_join
from tallyglass.plans.airline.facts import ROUTE_KEYS, lead_days
from tallyglass.plans.airline.models import (
    TRAINING_END,
    fit_log_fares,
    lead_band,
    with_expected_fare,
)
from tallyglass.session import cut_lineage, run_steps_concurrently
from tallyglass.sources.tables import inline_table, stage

# Single outcomes are noisy; this pseudo-count shrinks route and class acceptance towards the mean.
ACCEPTANCE_SHRINKAGE = 50.0

# Eight pseudo-observations (markup, appetite, label, count) keep the fit well defined on any data.
# They encode a prior acceptance rate of 75% at a low fare and 25% at a high fare.
PRIOR_OFFERS = (
    (-0.5, 0.5, 1, 3),
    (-0.5, 0.5, 0, 1),
    (0.5, 0.5, 1, 1),
    (0.5, 0.5, 0, 3),
)


@dataclass(frozen=True)
class PriceResponse:
    """Logistic regression of offer acceptance on *markup*, defined as ln(fare / expected fare).

    ``appetite`` models the baseline acceptance rate by route, fare class and lead time.
    ``markup_weight`` is never positive, so a higher fare never raises the acceptance probability.
    """

    log_fares: AdditiveModel
    appetite: AdditiveModel
    intercept: float
    markup_weight: float
    appetite_weight: float

    @classmethod
    def fit(cls, quotes: DataFrame) -> "PriceResponse":
        """Fit the model on the :func:`quoted_fares` rows with a known outcome."""
        labelled = quotes.withColumn("label", F.col("accepted").cast("int")).dropna(
            subset="label"
        )
        binned = _with_lead_band(labelled)
        factors = (ROUTE_KEYS, ["fare_conditions", "lead_band"])
        fare_model, acceptance_model = run_steps_concurrently(
            quotes.sparkSession,
            lambda: fit_log_fares(labelled),
            lambda: fit_additive_model(
                binned, "label", *factors, shrinkage=ACCEPTANCE_SHRINKAGE
            ),
        )
        enriched = _with_markup(
            acceptance_model.predict(binned, "appetite"), fare_model
        )
        # Aggregate similar offers into weighted rows so solver cost does not scale with table size.
        counts = enriched.groupBy(
            F.round("markup", 2), F.round("appetite", 2), "label"
        ).count()
        schema = "markup double, appetite double, label int, count bigint"
        examples = cut_lineage(
            inline_table(quotes.sparkSession, PRIOR_OFFERS, schema).union(counts)
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-4, family="binomial"
        )
        estimator.setUpperBoundsOnCoefficients(Matrices.dense(1, 2, [0.0, 100.0]))
        features = array_to_vector(F.array("markup", "appetite"))
        model = estimator.fit(examples.withColumn("features", features))
        return cls(
            fare_model,
            acceptance_model,
            model.intercept,
            *map(float, model.coefficients)
        )

    def with_usual_odds(self, df: DataFrame, days_col: str = "lead_days") -> DataFrame:
        """Add ``usual_odds``, the acceptance log-odds at the expected fare and given lead time."""
        scored = self.appetite.predict(_with_lead_band(df, days_col), "usual_odds")
        log_odds = self.intercept + self.appetite_weight * F.col("usual_odds")
        return scored.withColumn("usual_odds", log_odds).drop("lead_band")

    def chance(self, markup: Column) -> Column:
        """Return the acceptance probability at ``markup``. Apply :meth:`with_usual_odds` first."""
        return 1 / (1 + F.exp(-F.col("usual_odds") - self.markup_weight * markup))


def quoted_fares(offers: DataFrame, flights: DataFrame) -> DataFrame:
    """Return distinct, dated, positive-fare offers with route, ``lead_days`` and ``accepted``."""
    valid = offers.filter((F.col("amount") > 0) & F.col("offered_at").isNotNull())
    schedule = flights.select("flight_id", "scheduled_departure", *ROUTE_KEYS)
    has_outcome = F.col("outcome").isin("accepted", "declined")
    return stage(
        salted_join(
            valid.distinct(), schedule, ["flight_id"], "left", skew_source=valid
        )
        .withColumn("booked_on", F.col("offered_at").cast("date"))
        .withColumn("lead_days", lead_days())
        .withColumn("accepted", F.when(has_outcome, F.col("outcome") == "accepted"))
    )


def predict_acceptance(
    offers: DataFrame,
    flights: DataFrame,
    training_end: date = TRAINING_END,
    factor: float = 1.1,
) -> DataFrame:
    """Predict each holdout offer's acceptance probability at its fare and ``factor`` times it."""
    quotes = quoted_fares(offers, flights)
    is_training = F.col("offered_at") < start_of_day_literal(training_end)
    model = PriceResponse.fit(quotes.filter(is_training))
    holdout = _with_markup(
        model.with_usual_odds(quotes.filter(~is_training)), model.log_fares
    )
    return holdout.select(
        "offer_id",
        "accepted",
        model.chance(F.col("markup")).alias("probability"),
        model.chance(F.col("markup") + F.log(F.lit(factor))).alias(
            "dearer_probability"
        ),
    )


def _with_lead_band(df: DataFrame, days_col: str = "lead_days") -> DataFrame:
    return df.withColumn("lead_band", lead_band(F.col(days_col)))


def _with_markup(quotes: DataFrame, fare_model: AdditiveModel) -> DataFrame:
    expected_fares = with_expected_fare(quotes, fare_model, "lead_days", "markup")
    return expected_fares.withColumn("markup", F.log(F.col("amount") / F.col("markup")))
