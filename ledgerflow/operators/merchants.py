"""Merchants behind the many spellings of a name, and transaction categories learned from them."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD = ["transaction_id", "ingested_at"]


def _words(name: Column) -> Column:
    """Lower-case words of a merchant name; payment references, such as ``ref0a1b2c``, are left out."""
    return F.filter(F.split(F.lower(name), r"[ \t\n\r]+"), lambda word: (word != "") & ~word.rlike(r"^ref[0-9a-f]{6}\z"))


def merchant_key(name: Column) -> Column:
    """The name that all spellings of a merchant share; NULL without any words."""
    return F.nullif(F.array_join(_words(name), " "), F.lit(""))


def category_label(category: Column) -> Column:
    """A category in lower case without outer white space; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(category), r"^\s+|\s+\z", ""), F.lit(""))


def dim_merchants(transactions: DataFrame) -> DataFrame:
    """One row per merchant, with figures over its completed transactions.

    The distinct counts and the main category are counted apart, so that each
    is combined before its shuffle and no row is multiplied.
    """
    rows = transactions.withColumn("merchant_key", merchant_key(F.col("merchant_name"))).where("merchant_key IS NOT NULL")
    done = F.col("status") == "completed"

    def total(kind: str) -> Column:
        amount = F.sum(F.when(done & (F.col("transaction_type") == kind), F.col("amount")))
        return F.coalesce(amount, F.lit(0)).cast("decimal(20,2)")

    figures = rows.groupBy("merchant_key").agg(
        F.count_distinct("merchant_name").alias("name_variants"), F.count_if(done).alias("transaction_count"),
        total("debit").alias("total_debits"), total("credit").alias("total_credits"),
        F.min(F.when(done, F.col("transaction_date"))).alias("first_transaction_date"),
        F.max(F.when(done, F.col("transaction_date"))).alias("last_transaction_date"))
    accounts = rows.where(done).groupBy("merchant_key").agg(F.count_distinct("account_id").alias("account_count"))
    categories = (rows.where(done).groupBy("merchant_key", category_label(F.col("category")).alias("label")).count()
                  .where("label IS NOT NULL").groupBy("merchant_key")
                  .agg(F.min(F.struct(-F.col("count"), "label")).getField("label").alias("main_category")))
    return (figures.join(accounts, "merchant_key", "left").join(categories, "merchant_key", "left")
            .select("merchant_key", "name_variants", "transaction_count", F.coalesce("account_count", F.lit(0)).alias("account_count"),
                    "total_debits", "total_credits", "first_transaction_date", "last_transaction_date", "main_category"))


def with_features(transactions: DataFrame) -> DataFrame:
    """One row per loaded transaction with its ``label``, whether it is ``held_out`` and the ``terms`` that describe it.

    Terms are the merchant's name, its words, the type and the size of the amount.
    """
    size = F.concat(F.lit("size="), F.coalesce(F.floor(F.log2(F.col("amount").cast("double"))).cast("string"), F.lit("none")))
    kind = F.concat(F.lit("type="), F.coalesce(F.lower(F.trim("transaction_type")), F.lit("none")))
    name = F.concat(F.lit("merchant="), F.coalesce(merchant_key(F.col("merchant_name")), F.lit("none")))
    words = F.coalesce(_words(F.col("merchant_name")), F.array().cast("array<string>"))
    return transactions.repartition(*LOAD).dropDuplicates(LOAD).select(
        *LOAD, "category", category_label(F.col("category")).alias("label"),
        F.col("transaction_id").endswith("0").alias("held_out"), F.concat(F.array(name, kind, size), words).alias("terms"))


def train_categories(described: DataFrame) -> PipelineModel:
    """Learn categories from the labelled transactions that are not held out.

    Naive Bayes needs one sum per term and category.  So transactions that are
    described alike are counted first, and each such group is one training row
    with its count as weight.
    """
    known = described.where("label IS NOT NULL AND NOT held_out").groupBy("label", "terms").agg(
        F.count("*").cast("double").alias("transactions")).persist()
    try:
        # One row per category, the most frequent first.
        totals = known.groupBy("label").agg(F.sum("transactions").alias("n")).orderBy(F.desc("n"), "label").collect()
        names = [r["label"] for r in totals]
        labels = StringIndexerModel.from_labels(names, inputCol="label", outputCol="label_index")
        terms = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 15, binary=True)
        model = Pipeline(stages=[terms, NaiveBayes(labelCol="label_index", weightCol="transactions")]).fit(labels.transform(known))
    finally:
        known.unpersist()
    return PipelineModel([*model.stages, IndexToString(inputCol="prediction", outputCol="predicted_category", labels=names)])


def categorized(described: DataFrame, model: PipelineModel) -> DataFrame:
    """Every transaction with the category that the model chooses; it fills in where there is no label."""
    return model.transform(described).select(
        *LOAD, "category", "predicted_category", F.coalesce("label", "predicted_category").alias("filled_category"))


def held_out_accuracy(result: DataFrame) -> DataFrame:
    """How often the model agrees with the labels it has not seen."""
    label = category_label(F.col("category"))
    return (result.where(F.col("transaction_id").endswith("0") & label.isNotNull())
            .agg(F.count("*").alias("held_out_rows"), F.avg((F.col("predicted_category") == label).cast("double")).alias("accuracy")))
