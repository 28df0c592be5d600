"""Predict at listing time whether an offer will be accepted quickly."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions import cells, months
from homeledger.functions.text import strip_company_suffix
from homeledger.operators import regression
from homeledger.operators.homes import get_home_listings
from homeledger.operators.ordering import add_row_numbers
from homeledger.plans.models import features
from homeledger.plans.models.valuation import PREDICTION_START_DATE
from homeledger.runtime import Checkpoint, checkpoint, resolve_output_folder
from homeledger.sinks.csv_files import write_report
from homeledger.sinks.tables import write_table
from homeledger.sources.tables import Tables, load_table

QUICK_CONTRACT_DAYS = 30

# Binary labels are noisy, so strong regularization shrinks a level's effect unless it has many listings.
QUICK_CONTRACT_TERMS = regression.Terms(
    slopes={"size": 5.0},
    effects={
        "county": 15.0,
        "city": 200.0,
        "zip": 300.0,
        "subtype": 300.0,
        "season": 60.0,
        "asking_class": 500.0,
        "office": 500.0,
    },
)


def roc_area(predictions: Checkpoint, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the listing count and the ROC AUC of ``score_col`` against ``label_col``; ties count half."""
    ranked = add_row_numbers(
        predictions, [F.col(score_col), F.col("listingkey")], "rank"
    )
    score_groups = ranked.groupBy(score_col).agg(
        F.avg("rank").alias("rank"),
        F.count_if(label_col).alias("hits"),
        F.count("*").alias("rows"),
    )
    positive_count = F.sum("hits").cast("double")
    total_count = F.sum("rows")
    u_statistic = (
        F.sum(F.col("rank") * F.col("hits")) - positive_count * (positive_count + 1) / 2
    )
    auc = F.try_divide(u_statistic, positive_count * (total_count - positive_count))
    return score_groups.agg(
        F.coalesce(total_count, F.lit(0)).alias("listing_count"), auc.alias("roc_area")
    )


def _build_listing_features(
    history: DataFrame, first_predicted_day: datetime.date
) -> Checkpoint:
    listings = get_home_listings(
        history,
        "county",
        "city",
        "zip",
        "subtype",
        "area",
        "originallistprice",
        "purchasecontractdate",
        office=strip_company_suffix(cells.folded("listofficename")),
        seen=months.to_utc_date("pulled_at"),
    )
    derived_columns = {
        "known": F.col("start") < first_predicted_day,
        "quick": F.expr(
            f"coalesce(datediff(purchasecontractdate, start) <= {QUICK_CONTRACT_DAYS}, false)"
        ),
        "size": features.log_relative_area(F.col("area")),
        "season": F.month("start"),
        "asking_class": F.expr("floor(4 * (log2(originallistprice) - log2(area)))"),
    }
    labeled = listings.filter(
        F.datediff("seen", "start") >= QUICK_CONTRACT_DAYS
    ).withColumns(derived_columns)
    return checkpoint(
        labeled,
        base_rate=F.expr("(count_if(known AND quick) + 1) / (count_if(known) + 2)"),
    )


def quick_contract_model(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    first_predicted_day: datetime.date = PREDICTION_START_DATE,
) -> DataFrame:
    """Train on earlier listings and predict the probability of an accepted offer within 30 days for later ones.

    Only listings observed for at least 30 days are included. The model is a logistic regression fitted
    with a single Newton step from the base rate, which avoids iterative training and approximates the
    full fit when effects are moderate. It is written to ``quick_contract_model`` and predictions use
    the saved model. Their ROC AUC is written to ``quick_contract_accuracy``.
    """
    folder = resolve_output_folder(spark, output_dir, "quick-contracts")
    listings = _build_listing_features(
        load_table(spark, tables, "listing_history"), first_predicted_day
    )
    prior = F.lit(listings.measured["base_rate"])
    working_response = F.log(prior / (1 - prior)) + (
        F.col("quick").cast("double") - prior
    ) / (prior * (1 - prior))
    train_df = listings.frame.filter("known").withColumn("log_odds", working_response)
    model = write_table(
        regression.fit(train_df, "log_odds", QUICK_CONTRACT_TERMS),
        f"{folder}/quick_contract_model",
    )

    scored_df = regression.predict(
        listings.frame.filter("NOT known"), model, QUICK_CONTRACT_TERMS, "log_odds"
    )
    predictions = checkpoint(
        scored_df.selectExpr(
            "listingkey", "quick", "1 / (1 + exp(-log_odds)) AS probability"
        )
    )
    write_report(
        roc_area(predictions, "probability", "quick"),
        f"{folder}/quick_contract_accuracy",
    )
    return predictions.frame
