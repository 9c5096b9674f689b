"""Fill missing or unusable ship modes with a predicted mode."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.functions import checks, numbers
from mapwright.operators import classify
from mapwright.operators.lines import distinct_lines
from mapwright.operators.routing import file_stem
from mapwright.session import stage
from mapwright.sources.tables import LINE_KEY, invoice_lines

# The ship modes a line may carry, after trimming and upper-casing.
SHIP_MODES = ["AIR", "SEA", "FTL", "LTL", "RAIL", "PARCEL"]
HOLDOUT_SHARE = 0.2
SEED = 42

log = logging.getLogger(__name__)


def ship_mode_label(c) -> F.Column:
    """The usable mode of a raw value (trimmed, upper-cased), else NULL."""
    mode = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(mode.isin(SHIP_MODES), mode)


def line_features() -> dict:
    """Categorical features of an invoice line."""
    qty = numbers.cast_int("quantity")
    amount = numbers.parse_amount("amount")
    return {
        "commodity": checks.canonical_commodity("erp_commodity_id"),
        "city": checks.canonical_city("city"),
        "stem": file_stem("file_name"),
        "month": F.substring("accounting_date", 6, 2),
        "qty_log2": F.when(qty > 0, F.floor(F.log2(qty))),
        "amount_log2": F.when(amount > 0, F.floor(F.log2(amount.cast("double")))),
    }


def predict_ship_modes(lines: DataFrame, seed: int = SEED) -> DataFrame:
    """A predicted mode for every distinct line whose ship mode is missing or unusable.

    Trained on labelled lines minus a seeded 20% hold-out; the model is kept
    only if it beats the majority mode on the hold-out, else every line gets
    the majority mode.
    """
    # All steps below read the staged features, so lines are de-duplicated and parsed once.
    lines = stage(lines.sparkSession, distinct_lines(lines).select(
        *LINE_KEY, ship_mode_label(F.col("ship_mode")).alias("label"),
        *[value.alias(name) for name, value in line_features().items()]), "line-features")
    bucket = F.abs(F.xxhash64(F.lit(seed), *LINE_KEY)) % 1000
    lines = lines.withColumn("__holdout", bucket < int(HOLDOUT_SHARE * 1000))
    feats = {name: F.col(name) for name in line_features()}
    labelled = lines.where(F.col("label").isNotNull())
    train = labelled.where(~F.col("__holdout"))
    held = labelled.where(F.col("__holdout"))
    model = classify.fit(train, "label", feats, SHIP_MODES)
    model_acc, majority_acc = classify.accuracy(model, held, "label", feats)
    model.use_model = model_acc > majority_acc
    log.info("ship-mode model hold-out accuracy %.4f, majority rule %.4f, using %s",
             model_acc, majority_acc, "model" if model.use_model else "majority")
    unlabelled = lines.where(F.col("label").isNull())
    return classify.predict(model, unlabelled, LINE_KEY, feats, "predicted_mode")


def predict_missing_ship_mode(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Fill missing or unusable ship modes with a mode predicted from the line."""
    return predict_ship_modes(invoice_lines(spark, base_dir), seed)
