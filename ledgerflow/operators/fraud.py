"""Fraud scoring of accounts, trained on past fraud flags.

Features are per-account aggregates of the account's transactions (volume,
transfer behaviour, failed rows), its status and balance, and its owner's
credit profile - never the flags themselves.  A logistic regression from
Spark ML is trained on accounts outside a held-out set (IDs ending in 0 or 1)
and judged there by the area under the ROC curve.  Feature building and
training are distributed; no account data comes to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.rules import count_where, utc_date


def _norm(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def _log(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def transaction_features(transactions: DataFrame) -> DataFrame:
    """Activity of each account: volumes, transfer behaviour, failures."""
    status, kind, amount = _norm("status"), _norm("transaction_type"), F.col("amount")
    transfer = kind == "transfer"
    agg = (transactions.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(transfer).alias("transfers"),
        count_where(status == "failed").alias("failed"),
        count_where(status == "pending").alias("pending"),
        count_where(transfer & (amount > 1000)).alias("large_transfers"),
        F.max(F.when(transfer, amount)).alias("max_transfer"),
        F.sum(F.when(transfer, amount)).alias("transfer_volume"),
        F.avg(amount.cast("double")).alias("mean_amount"),
        F.max(amount).alias("max_amount"),
        F.count_distinct("transaction_date").alias("active_days")))
    return agg.select(
        "account_id",
        _log(F.col("rows")).alias("log_rows"),
        _log(F.col("transfers")).alias("log_transfers"),
        _log(F.col("failed")).alias("log_failed"),
        _log(F.col("pending")).alias("log_pending"),
        _log(F.col("large_transfers")).alias("log_large_transfers"),
        _log(F.col("max_transfer")).alias("log_max_transfer"),
        _log(F.col("transfer_volume")).alias("log_transfer_volume"),
        _log(F.col("mean_amount")).alias("log_mean_amount"),
        _log(F.col("max_amount")).alias("log_max_amount"),
        (F.col("transfers") / F.col("rows")).alias("transfer_share"),
        (F.col("failed") / F.col("rows")).alias("failed_share"),
        (F.col("transfers") / F.greatest(F.col("active_days"), F.lit(1))).alias("transfers_per_day"))


def account_features(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Status, type and balance of each account and its owner's profile.

    Repeated account rows are folded into one row per account.
    """
    owners = customers.groupBy("customer_id").agg(
        F.min("credit_score").alias("credit_score"),
        F.max((_norm("risk_category") == "high").cast("int")).alias("owner_high_risk"),
        F.max((_norm("customer_type") == "business").cast("int")).alias("owner_business"))
    a = accounts.where(F.col("account_id").isNotNull())
    joined = a.join(owners, "customer_id", "left")
    return joined.groupBy("account_id").agg(
        F.max((_norm("account_status") == "suspended").cast("int")).alias("suspended"),
        F.max((_norm("account_status") == "closed").cast("int")).alias("closed"),
        F.max((_norm("account_type") == "credit_card").cast("int")).alias("card"),
        F.max((F.col("current_balance") < 0).cast("int")).alias("negative_balance"),
        F.max(F.col("owner_high_risk")).alias("owner_high_risk"),
        F.max(F.col("owner_business")).alias("owner_business"),
        F.max(F.col("credit_score").isNull().cast("int")).alias("no_score"),
        F.min(F.coalesce(F.col("credit_score"), F.lit(650))).alias("credit_score"))


def labelled_accounts(accounts: DataFrame, customers: DataFrame, transactions: DataFrame,
                      fraud_flags: DataFrame) -> DataFrame:
    """One row per account: features, fraud label and held-out marker."""
    flagged = fraud_flags.select("account_id").distinct().withColumn("label", F.lit(1.0))
    features = account_features(accounts, customers).join(transaction_features(transactions), "account_id", "left")
    feature_cols = [c for c in features.columns if c != "account_id"]
    features = features.fillna(0.0, subset=feature_cols)
    return (features.join(flagged, "account_id", "left").fillna(0.0, subset=["label"])
            .withColumn("held_out", F.substring("account_id", -1, 1).isin("0", "1")))


@dataclass
class FraudModel:
    model: PipelineModel
    held_out_auc: float | None

    def score(self, accounts: DataFrame) -> DataFrame:
        scored = self.model.transform(accounts)
        return scored.select("account_id", vector_to_array("probability")[1].alias("fraud_score"))


def train(labelled: DataFrame, reg_param: float = 0.001) -> FraudModel:
    """Fit on accounts outside the held-out set; report held-out ROC area."""
    feature_cols = [c for c in labelled.columns if c not in ("account_id", "label", "held_out")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                           maxIter=100),
    ])
    model = pipeline.fit(labelled.where(~F.col("held_out")))
    held = model.transform(labelled.where(F.col("held_out")))
    labels = held.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    auc = None
    if labels[0] and labels[1]:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(held)
    return FraudModel(model, auc)


def pre_flag_activity(transactions: DataFrame, fraud_flags: DataFrame, days: int = 7) -> DataFrame:
    """Each distinct fraud flag with its account's activity in the ``days``
    calendar days before the flag's UTC day (the flag day itself excluded).

    Rows of any status count, since failed attempts are part of what a
    reviewer looks for; status and type compare trimmed and lower-cased.  A
    flag on an account without transactions in the window gets zeros.

    Each flag is expanded to the ``days`` dates of its window, and flags meet
    activity in an equi-join on account and date, never a range join.
    Transactions are first cut to the flagged accounts, which are few even where
    their windows have too many (account, date) pairs to broadcast, and then to
    these pairs.  So few transactions are shuffled.  They are reduced to one row
    per account and day, partially aggregated before the shuffle so a hot account
    is spread over its days.
    """
    flags = (fraud_flags.select("account_id", "flagged_at", "reason", "source").distinct()
             .withColumn("_flag_day", utc_date("flagged_at")))
    dates = F.sequence(F.date_sub("_flag_day", days), F.date_sub("_flag_day", 1))
    window = flags.select("*", F.explode_outer(dates).alias("transaction_date"))
    covered = window.select("account_id", "transaction_date").distinct()
    per_day = (transactions.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
               .join(flags.select("account_id").distinct(), "account_id", "left_semi")
               .join(covered, ["account_id", "transaction_date"], "left_semi")
               .groupBy("account_id", "transaction_date")
               .agg(F.count(F.lit(1)).alias("_n"),
                    count_where(_norm("status") == "failed").alias("_failed"),
                    count_where(_norm("transaction_type") == "transfer").alias("_transfers"),
                    F.sum(F.when(_norm("transaction_type") == "transfer", F.col("amount"))).alias("_transfer_amount"),
                    F.sum("amount").alias("_amount")))
    joined = window.join(per_day, ["account_id", "transaction_date"], "left")
    return (joined.groupBy("account_id", "flagged_at", "reason", "source", "_flag_day")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("transaction_count"),
                 F.coalesce(F.sum("_failed"), F.lit(0)).cast("bigint").alias("failed_count"),
                 F.coalesce(F.sum("_transfers"), F.lit(0)).cast("bigint").alias("transfer_count"),
                 F.coalesce(F.sum("_transfer_amount"), F.lit(0)).cast("decimal(20,2)").alias("transfer_amount"),
                 F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
                 F.count("_n").alias("active_days"))
            .select("account_id", "flagged_at", "reason", "source",
                    F.date_sub("_flag_day", days).alias("window_start"),
                    F.date_sub("_flag_day", 1).alias("window_end"),
                    "transaction_count", "failed_count", "transfer_count", "transfer_amount", "total_amount",
                    "active_days"))
