"""Readers and writers of tuning trial records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer settings of a trial configuration, then its two real-valued ones.
INT_SETTINGS = ["batch_size", "decoder_layers", "dim_att", "dim_val", "encoder_layers", "epochs",
                "input_feat_dec", "input_feat_enc", "lr_step", "n_heads", "prediction_step", "random_seed",
                "seq_len"]
REAL_SETTINGS = ["gamma", "lr"]
SETTINGS = INT_SETTINGS + REAL_SETTINGS
TRIAL_COLUMNS = ["trial_id", "experiment", "trial_dir", "job_id"]

_CONFIG = T.StructType([T.StructField(k, T.DoubleType()) for k in SETTINGS])
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INT_MAX = 2 ** 31 - 1


def parse_trial_params(trial_params: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed configurations and a quarantine of malformed or incomplete ones.

    Each ``params_json`` is parsed against the 15 settings as JSON numbers:
    a string or boolean value fails to parse and counts as missing, an
    integer setting must have no fractional part (``64.0`` is 64), extra
    keys are ignored.  Returns ``(valid, quarantine)``; the quarantine keeps
    the trial's columns, the text and a ``reason``.
    """
    parsed = trial_params.select(*TRIAL_COLUMNS, "params_json",
                                 F.from_json("params_json", _CONFIG, _STRICT).alias("p"))
    # The text must be the only element of a list, and what follows it must still be read: one object, nothing after it.
    listed = F.from_json(F.concat(F.lit("["), "params_json", F.lit("]")), "array<map<string,string>>", _STRICT)
    followed = F.from_json(F.concat(F.lit('{"v":'), "params_json", F.lit(',"after the text":1}')),
                           "v map<string,string>, `after the text` int", _STRICT)
    alone = F.coalesce((F.size(listed) == 1) & (followed["after the text"] == 1), F.lit(False))
    problems = []
    for k in SETTINGS:
        v = F.col(f"p.{k}")
        problems.append(F.when(v.isNull(), F.lit(f"{k}: missing or not a number")))
        if k in INT_SETTINGS:
            bad_int = (v != F.floor(v)) | (F.abs(v) > _INT_MAX) | F.isnan(v)
            problems.append(F.when(v.isNotNull() & bad_int, F.lit(f"{k}: not an integer")))
        else:
            problems.append(F.when(v.isNotNull() & F.isnan(v), F.lit(f"{k}: not a number")))
    reason = F.when(F.col("p").isNull() | ~alone, F.lit("not a JSON object")).otherwise(
        F.nullif(F.concat_ws("; ", *problems), F.lit("")))
    checked = parsed.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).select(
        *TRIAL_COLUMNS, *[F.col(f"p.{k}").cast("int").alias(k) for k in INT_SETTINGS],
        *[F.col(f"p.{k}").alias(k) for k in REAL_SETTINGS])
    quarantine = checked.where(F.col("reason").isNotNull()).select(*TRIAL_COLUMNS, "params_json", "reason")
    return valid, quarantine


def read_trial_progress(progress: DataFrame) -> DataFrame:
    """The per-epoch log columns the reports use, with explicit types (NaN kept)."""
    return progress.select(
        F.col("trial_id").cast("string"), F.col("training_iteration").cast("int"), F.col("loss").cast("double"),
        F.col("timestamp").cast("timestamp"), F.col("iterations_since_restore").cast("int"))


def trial_losses_object(losses: DataFrame) -> DataFrame:
    """One row holding a JSON object from trial id to test loss (NaN written as null).

    The object is the exchange format of the tuning reports; it has one
    member per tested trial.
    """
    value = F.when(F.isnan("test_loss"), F.lit(None).cast("double")).otherwise(F.col("test_loss"))
    entries = F.collect_list(F.struct(F.col("trial_id").cast("string"), value))
    return losses.agg(F.to_json(F.map_from_entries(entries)).alias("losses_json")).select(
        F.coalesce("losses_json", F.lit("{}")).alias("losses_json"))


def write_trial_losses(losses: DataFrame, path: str) -> str:
    """Write the trial-to-loss object to a single text file under ``path``."""
    trial_losses_object(losses).coalesce(1).write.mode("errorifexists").text(path)
    return path


def read_trial_losses(spark: SparkSession, path: str) -> DataFrame:
    """Read a trial-to-loss JSON object back as one row per trial."""
    text = spark.read.text(path, wholetext=True)
    members = text.select(F.explode(F.from_json("value", T.MapType(T.StringType(), T.DoubleType())))
                          .alias("trial_id", "test_loss"))
    return members
