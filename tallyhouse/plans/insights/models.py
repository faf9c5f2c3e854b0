"""Simple demand forecasting, credit risk and customer segmentation models, fitted on the full dataset."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.clustering import fit_centres, nearest_centre, standardise
from tallyhouse.operators.trends import fit_linear_trends
from tallyhouse.plans.sales.facts import (
    invoice_totals,
    load_invoices_and_lines,
    compute_monthly_item_sales,
)
from tallyhouse.registry import job
from tallyhouse.sources.tables import load
from tallyhouse.workspace import materialize


@job
def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each item's monthly units and forecast the latest invoiced month, floored at zero.

    The latest month is incomplete, so only earlier months, indexed from 0, are used for training. Months without
    lines count as zero sales. The result is empty with fewer than two months of history.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    first, latest = invoices.agg(
        *[zero_if_null(month_index(fn("invoice_date"))) for fn in (F.min, F.max)]
    ).first()
    history_months = latest - first
    series = compute_monthly_item_sales(invoices, lines).withColumn(
        "month_no", month_index("invoice_month") - first
    )
    train_df = series.filter(
        (F.col("month_no") < history_months) & F.lit(history_months >= 2)
    )
    trends = fit_linear_trends(
        train_df,
        ["stock_item_id"],
        "month_no",
        "total_quantity",
        length=max(history_months, 2),
    )
    forecast = F.greatest(
        F.col("intercept") + F.col("slope") * history_months, F.lit(0.0)
    )
    return trends.select(
        "stock_item_id",
        "intercept",
        "slope",
        forecast.alias("forecast_quantity"),
        "rmse",
    )


@job
def credit_hold_scores(
    spark: SparkSession, data_dir: str, penalty: float = 0.005
) -> DataFrame:
    """Predict each customer's credit hold probability with a logistic regression trained on labelled customers.

    The features are payment days divided by 30, discount percentage divided by 10, and the statement-sent flag;
    nulls are imputed as 0. The fit minimises the mean log loss plus ``penalty`` times the sum of squared
    coefficients. The probability is null unless both classes are present in the training data.
    """
    customers = load(spark, data_dir, "customer_accounts")
    feature_scales = {
        "payment_days": 30,
        "standard_discount_percentage": 10,
        "is_statement_sent": 1,
    }
    features = [
        zero_if_null(F.col(name).cast("double") / scale)
        for name, scale in feature_scales.items()
    ]
    probability = _fit_predict_probability(
        customers, features, "is_on_credit_hold", penalty
    )
    return customers.select(
        "customer_id", "is_on_credit_hold", probability.alias("hold_probability")
    )


@job
def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Group invoiced customers into ``segments`` clusters by recency, frequency and monetary value (RFM).

    Runs k-means on the log-transformed, standardised metrics. Clusters are deterministic and are numbered
    roughly from most to least recent.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    as_of_date = invoices.agg(F.max("invoice_date")).scalar()
    rfm = materialize(
        invoices.join(invoice_totals(lines), "invoice_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_date"),
            F.count("*").alias("invoice_count"),
            zero_if_null(F.sum("invoice_total")).alias("total_amount"),
        )
        .join(
            load(spark, data_dir, "customer_accounts").select("customer_id"),
            "customer_id",
        )
        .select(
            "customer_id",
            F.datediff(as_of_date, "last_date").alias("recency_days"),
            "invoice_count",
            "total_amount",
        )
    )
    log_features = {
        f"_{name}": F.log1p(F.greatest(name, F.lit(0)).cast("double"))
        for name in rfm.columns[1:]
    }
    feature_cols = list(log_features)
    scaled_df = standardise(rfm.withColumns(log_features), feature_cols)
    segment = nearest_centre(
        feature_cols, fit_centres(scaled_df, feature_cols, segments)
    )
    return scaled_df.select(*rfm.columns, segment.alias("segment"))


def _fit_predict_probability(
    df: DataFrame, features: list[Column], label_col: str, penalty: float
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Rows with identical features and label are aggregated into one weighted example, so each iteration scans less data.
    """
    train_df = materialize(
        df.filter(F.col(label_col).isNotNull())
        .groupBy(
            F.array(*features).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        .count()
    )
    if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
        return F.lit(None).cast("double")
    # MLlib multiplies the L2 term by 1/2, so double the penalty to compensate.
    regression = LogisticRegression(
        weightCol="count", regParam=2 * penalty, standardization=False, tol=1e-12
    )
    model = regression.fit(train_df.withColumn("features", array_to_vector("features")))
    score = sum(
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-(score + model.intercept)))
