"""Predict home sale prices."""

import datetime
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions import cells
from homeledger.operators import regression
from homeledger.operators.homes import get_home_sales, price_per_sqft
from homeledger.operators.joins import join_lookup
from homeledger.operators.quantiles import median, summarize
from homeledger.plans.models import features
from homeledger.runtime import Checkpoint, checkpoint, resolve_output_folder
from homeledger.sinks.csv_files import write_report
from homeledger.sinks.tables import write_table
from homeledger.sources.tables import Tables, load_table

PREDICTION_START_DATE = datetime.date(2026, 1, 1)

# For training, price per square foot is clipped to within this factor of its market's median.
CLIP_FACTOR = 3.0

# Ridge penalties act as pseudo-counts: each shrinks a level's effect towards zero like that many extra average sales.
PRICE_TERMS = regression.Terms(
    slopes={"size": 1.0, "years": 5.0},
    effects={
        "county": 0.5,
        "city": 1.0,
        "zip": 1.5,
        "neighbourhood": 15.0,
        "subtype": 2.0,
        "lot_class": 5.0,
        "decade_built": 20.0,
        "amenities": 5.0,
        "season": 50.0,
    },
)


def _build_sale_features(
    sold: DataFrame, first_predicted_day: datetime.date
) -> Checkpoint:
    amenities = F.concat_ws(
        "+",
        *(F.when(cells.boolean(name), name) for name in ("poolprivateyn", "viewyn")),
    )
    sales = get_home_sales(
        sold,
        "price",
        "area",
        "closedate",
        "county",
        "city",
        "zip",
        "subtype",
        "latitude",
        "longitude",
        lot_class=features.lot_size_bucket(),
        decade_built=features.decade_built(),
        amenities=amenities,
    )
    derived_columns = {
        "known": F.col("closedate") < first_predicted_day,
        "price_per_sqft": price_per_sqft(),
        "log_price_per_sqft": F.log("price") - F.log("area"),
        "size": features.log_relative_area(F.col("area")),
        "years": features.clamp(
            F.datediff("closedate", F.lit(first_predicted_day)) / 365.25, -10.0, 2.0
        ),
        "neighbourhood": features.neighbourhood_cell(),
        "season": F.month("closedate"),
    }
    return checkpoint(sales.withColumns(derived_columns))


def _with_target(train_df: DataFrame, clip_factor: float) -> DataFrame:
    """Add ``target``, the log price per square foot clipped around the median for the sale's county and city.

    Clipping per market limits the influence of data entry errors while preserving real differences between markets.
    """
    market_keys = ["county", "city"]
    max_offset = math.log(clip_factor)
    medians = train_df.groupBy(*market_keys).agg(
        F.approx_percentile("log_price_per_sqft", 0.5).alias("typical")
    )
    offset = features.clamp(
        F.col("log_price_per_sqft") - F.col("typical"), -max_offset, max_offset
    )
    return join_lookup(train_df, medians, market_keys).withColumn(
        "target", F.col("typical") + offset
    )


def price_model(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    first_predicted_day: datetime.date = PREDICTION_START_DATE,
    clip_factor: float = CLIP_FACTOR,
) -> DataFrame:
    """Train on sales before ``first_predicted_day`` and predict the price of every sale on or after it.

    Log price per square foot is regressed on location, property features and date. All earlier sales are
    used for training, with price per square foot clipped to within ``clip_factor`` of the market median.
    The model is written to ``price_model`` and predictions use the saved model. ``price_model_errors``
    compares its median relative error with a constant price-per-square-foot baseline.
    """
    folder = resolve_output_folder(spark, output_dir, "price-model")
    sales = _build_sale_features(
        load_table(spark, tables, "sold_history"), first_predicted_day
    )
    train_df = sales.frame.filter("known")
    coefficients = regression.fit(
        _with_target(train_df, clip_factor), "target", PRICE_TERMS
    )
    model = write_table(coefficients, f"{folder}/price_model")

    scored_df = regression.predict(
        sales.frame.filter("NOT known"), model, PRICE_TERMS, "estimate"
    )
    predicted_price = F.exp(
        features.clamp(F.col("estimate") + F.log("area"), -700.0, 700.0)
    )
    predictions = checkpoint(
        scored_df.select(
            "listingkey", "price", predicted_price.alias("predicted_price"), "area"
        )
    )

    baseline_row = summarize(
        train_df, ["known"], {"rate": median("price_per_sqft")}, sales.rows
    ).first()
    with_baseline = predictions.frame.withColumn(
        "baseline", F.col("area") * F.lit(baseline_row and baseline_row.rate)
    )
    unpivot_expr = (
        "stack(2, 'model', predicted_price, 'baseline', baseline) AS (predictor, guess)"
    )
    errors = with_baseline.selectExpr("price", unpivot_expr).withColumn(
        "error", F.expr("abs(guess / price - 1)")
    )
    aggregations = {"sale_count": F.count("*"), "median_error": median("error")}
    write_report(
        summarize(errors, ["predictor"], aggregations, predictions.rows),
        f"{folder}/price_model_errors",
    )
    return predictions.frame.drop("area")
