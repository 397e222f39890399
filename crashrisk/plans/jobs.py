"""End-to-end jobs over a data folder holding ``crash_persons``, ``crash_scenarios``
and ``crash_searches``. Each takes (spark, data_dir) and returns a DataFrame.

Report jobs are single lazy plans over the prepared table of ``model_store``.
Model jobs share that table and the fitted pipeline. Both are written under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashrisk.functions.labels import impairment_score
from crashrisk.ml import metrics as M
from crashrisk.ml.dictionary import encode_by_join
from crashrisk.ml.features import decode_table, encode_rows, vocabulary_table, with_string_features
from crashrisk.ml.model import (
    NBParameters,
    class_statistics,
    fit_naive_bayes,
    model_parameter_rows,
    nb_model_from,
    nb_parameters,
    p_fatal_from_log_odds,
    score,
)
from crashrisk.operators import approx, extract, quality, reports, search
from crashrisk.operators.hotspots import crash_location_hotspots
from crashrisk.operators.prepare import (
    distinct_records,
    prepare_records,
    drop_unused_columns,
    fill_scenario_features,
    prepare_columns,
)
from crashrisk.operators.sampling import fold_of, holdout_split, stratified_sample
from crashrisk.plans.model_store import fatality_model, labelled_for_training, prepared_table, record_table
from crashrisk.schema import EXAMPLE_SEARCH, FEATURES, INDEX_COLUMNS, MISSING, PREPARED_SCHEMA, DEMO_SCENARIO
from crashrisk.sources.tables import persons_in, scenarios_in, search_requests_in
from crashrisk.workspace import job_dir


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared records of the folder's crash table, shared by every job of the same input."""
    return prepared_table(spark, data_dir)


# --- preparation and extraction ---------------------------------------------------


def prepare_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the folder's crash table from scratch, write it to a new folder and read it back.

    A fresh folder, never an overwrite: the shared prepared table of the same
    input may be in use by other jobs while this one runs.
    """
    path = job_dir(spark, "prepared_runs")
    prepare_records(persons_in(spark, data_dir)).write.parquet(path)
    return spark.read.schema(PREPARED_SCHEMA).parquet(path)


def parse_crash_timestamp_job(spark, data_dir):
    return extract.parse_crash_timestamps(persons_in(spark, data_dir))


def driver_factor_extract_job(spark, data_dir):
    return extract.driver_factor_extract(persons_in(spark, data_dir))


def first_vehicle_config_job(spark, data_dir):
    return extract.first_vehicle_config(persons_in(spark, data_dir))


def fatality_labels_job(spark, data_dir):
    return quality.fatality_labels(persons_in(spark, data_dir))


# --- search ------------------------------------------------------------------------


def substring_filter_job(spark, data_dir, column: str = "LCLTY_NAME", text: str = "HARBOR"):
    return search.substring_filter(persons_in(spark, data_dir), column, text)


def search_crashes_job(spark, data_dir, **criteria):
    return search.search_crashes(persons_in(spark, data_dir), **(criteria or EXAMPLE_SEARCH))


def search_exact_match_job(spark, data_dir, **criteria):
    return search.search_exact_match(persons_in(spark, data_dir), **(criteria or EXAMPLE_SEARCH))


def preview_matches_job(spark, data_dir):
    return search.preview_matches(search_crashes_job(spark, data_dir))


def record_counts_job(spark, data_dir):
    return search.record_counts(persons_in(spark, data_dir), record_table(spark, data_dir), **EXAMPLE_SEARCH)


def batch_search_counts_job(spark, data_dir):
    persons = persons_in(spark, data_dir)
    return search.batch_search_counts(persons, search_requests_in(spark, data_dir), record_table(spark, data_dir))


# --- reports -------------------------------------------------------------------------


def area_condition_rates_job(spark, data_dir):
    return reports.area_condition_rates(_prepared(spark, data_dir))


def hourly_fatality_profile_job(spark, data_dir):
    return reports.hourly_fatality_profile(_prepared(spark, data_dir))


def driver_factor_frequencies_job(spark, data_dir):
    return reports.driver_factor_frequencies(_prepared(spark, data_dir))


def age_band_fatality_rates_job(spark, data_dir):
    return reports.age_band_fatality_rates(_prepared(spark, data_dir))


def impairment_fatality_rates_job(spark, data_dir):
    return reports.impairment_fatality_rates(_prepared(spark, data_dir))


def vehicle_config_fatality_rates_job(spark, data_dir):
    return reports.vehicle_config_fatality_rates(_prepared(spark, data_dir))


def locality_risk_ranking_job(spark, data_dir, min_records: int = 500):
    return reports.locality_risk_ranking(_prepared(spark, data_dir), min_records)


def district_condition_rollup_job(spark, data_dir):
    return reports.district_condition_rollup(_prepared(spark, data_dir))


def monthly_fatality_trend_job(spark, data_dir):
    prepared = prepared_table(spark, data_dir, with_datetime=True)
    return reports.monthly_fatality_trend(prepared, "raw_CRASH_DATETIME")


def crash_level_labels_job(spark, data_dir):
    # One prepared row per distinct record, with its label.
    return quality.crash_level_labels(_prepared(spark, data_dir))


def late_report_summary_job(spark, data_dir):
    return quality.late_report_summary(persons_in(spark, data_dir))


def duplicate_report_job(spark, data_dir):
    return quality.duplicate_report(persons_in(spark, data_dir))


def quarantine_invalid_records_job(spark, data_dir):
    """Write the quarantine table (and the rows passing every rule) and return the quarantine."""
    persons = persons_in(spark, data_dir)
    valid, bad = quality.split_valid(persons)
    base = job_dir(spark, "quarantine")  # a new folder per run: earlier results may still be read
    bad.write.parquet(f"{base}/quarantine")
    valid.write.parquet(f"{base}/valid")
    return spark.read.parquet(f"{base}/quarantine")


def scenario_dedup_job(spark, data_dir):
    return quality.scenario_dedup(scenarios_in(spark, data_dir))


def approx_distinct_crashes_by_locality_job(spark, data_dir):
    return approx.approx_distinct_crashes_by_locality(persons_in(spark, data_dir))


def approx_driver_age_quantiles_job(spark, data_dir):
    return approx.approx_driver_age_quantiles(persons_in(spark, data_dir))


def stratified_sample_by_locality_job(spark, data_dir, fraction: float = 0.1):
    return stratified_sample(prepared_table(spark, data_dir, with_key=True), fraction)


def holdout_split_job(spark, data_dir):
    return holdout_split(_prepared(spark, data_dir)).select("CRASH_NUMB", "PERS_NUMB", "is_test")


def crash_location_hotspots_job(spark, data_dir, k: int = 20):
    return crash_location_hotspots(persons_in(spark, data_dir), k)


# --- stand-in score metrics ------------------------------------------------------------


def _stand_in_scored(spark, data_dir) -> DataFrame:
    return _prepared(spark, data_dir).select(
        impairment_score().alias("score"), F.col("FATALITY_BIN").cast("double").alias("label")
    )


def threshold_counts_job(spark, data_dir):
    return M.threshold_counts(_stand_in_scored(spark, data_dir)).select("threshold", "tp", "fp")


def metrics_by_threshold_job(spark, data_dir):
    return M.metrics_by_threshold(M.threshold_counts(_stand_in_scored(spark, data_dir)))


def pr_curve_job(spark, data_dir):
    return M.pr_curve(M.threshold_counts(_stand_in_scored(spark, data_dir)))


def roc_curve_job(spark, data_dir):
    return M.roc_curve(M.threshold_counts(_stand_in_scored(spark, data_dir)))


def area_under_pr_job(spark, data_dir):
    return M.area_under_pr(M.threshold_counts(_stand_in_scored(spark, data_dir)))


def area_under_roc_job(spark, data_dir):
    return M.area_under_roc(M.threshold_counts(_stand_in_scored(spark, data_dir)))


def approx_area_under_roc_job(spark, data_dir, max_bins: int = M.BUCKETS):
    return M.area_under_roc(M.binned_threshold_counts(_stand_in_scored(spark, data_dir), max_bins=max_bins))


def confusion(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """tp, fp, tn, fn and accuracy of a hard prediction, from one aggregation."""
    p, y = F.col(prediction) == 1, F.col(label) == 1
    c = scored.agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & ~y).alias("tn"),
        F.count_if(~p & y).alias("fn"),
    )
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return c.select(
        *[F.col(k).cast("bigint").alias(k) for k in ("tp", "fp", "tn", "fn")],
        F.when(total == 0, 0.0).otherwise((F.col("tp") + F.col("tn")) / total).alias("accuracy"),
    )


def stand_in_accuracy_job(spark, data_dir):
    scored = _stand_in_scored(spark, data_dir).withColumn(
        "prediction", F.when(F.col("score") >= 1, 1.0).otherwise(0.0)
    )
    return confusion(scored)


# --- vocabularies and encoding --------------------------------------------------------


def category_vocabulary_job(spark, data_dir):
    return vocabulary_table(_prepared(spark, data_dir))


def vocabulary_from_training_rows_job(spark, data_dir):
    split = holdout_split(_prepared(spark, data_dir))
    return vocabulary_table(split.filter(~F.col("is_test")))


def decode_category_indices_job(spark, data_dir):
    return decode_table(vocabulary_table(prepared_table(spark, data_dir)))


def encode_training_set_job(spark, data_dir):
    prepared = prepared_table(spark, data_dir)
    return encode_by_join(prepared, vocabulary_table(prepared)).select(
        "CRASH_NUMB",
        F.col("PERS_NUMB").cast("int").alias("PERS_NUMB"),
        F.col("FATALITY_BIN").cast("double").alias("label"),
        "features",
    )


def _indexer(model: PipelineModel):
    return model.stages[0]


def encode_scenarios_job(spark, data_dir):
    m = fatality_model(spark, data_dir)
    scen = fill_scenario_features(scenarios_in(spark, data_dir))
    return encode_rows(_indexer(m.pipeline), scen).select("SCENARIO_ID", "features")


# --- the fatality model ---------------------------------------------------------------


def _score_test(m) -> DataFrame:
    return score(m.pipeline, labelled_for_training(m.test_rows))


def train_fatality_model_job(spark, data_dir):
    """Prepare, fit vocabularies once, split 66/34, fit, save, and write hold-out metrics."""
    m = fatality_model(spark, data_dir, refit=True)
    scored = _score_test(m).select("label", "prediction").cache()
    conf = confusion(scored).first()
    counts = M.threshold_counts(scored, score="prediction", label="label")
    aupr = M.area_under_pr(counts).first()["area_under_pr"]
    auroc = M.area_under_roc(counts).first()["area_under_roc"]
    scored.unpersist()
    tp, fp, tn, fn = conf["tp"], conf["fp"], conf["tn"], conf["fn"]

    def ratio(a, b):
        return a / b if b else 0.0

    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f1 = ratio(2 * precision * recall, precision + recall)
    f05 = ratio(1.25 * precision * recall, 0.25 * precision + recall)
    train_rows = m.training_rows.count()
    rows = [
        ("train_rows", float(train_rows)),
        ("test_rows", float(tp + fp + tn + fn)),
        ("accuracy", float(conf["accuracy"])),
        ("precision", precision),
        ("recall", recall),
        ("f1", f1),
        ("f05", f05),
        ("area_under_pr", float(aupr)),
        ("area_under_roc", float(auroc)),
    ]
    out = spark.createDataFrame(rows, "metric string, value double")
    path = job_dir(spark, "train_metrics")  # a new folder per run: earlier tables may still be read
    out.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def holdout_predictions_job(spark, data_dir):
    m = fatality_model(spark, data_dir)
    return _score_test(m).select(
        "CRASH_NUMB", F.col("PERS_NUMB").cast("int").alias("PERS_NUMB"), "label", "prediction", "p_fatal", "p_safe"
    )


def positive_case_scores_job(spark, data_dir, n: int = 10):
    preds = holdout_predictions_job(spark, data_dir)
    return preds.filter(F.col("label") == 1.0).orderBy("CRASH_NUMB", "PERS_NUMB").limit(n)


def holdout_probability_curves_job(spark, data_dir):
    m = fatality_model(spark, data_dir)
    return M.threshold_counts(_score_test(m), score="p_fatal", label="label").select("threshold", "tp", "fp")


def nb_model_parameters_job(spark, data_dir):
    """Naive Bayes fitted on every encoded record: log priors (slot -1) and log weights."""
    m = fatality_model(spark, data_dir)
    encoded = m.pipeline.stages[1].transform(_indexer(m.pipeline).transform(labelled_for_training(m.split)))
    nb = fit_naive_bayes(encoded.select("label", "features"))
    return spark.createDataFrame(model_parameter_rows(nb), "label double, slot int, log_prob double")


def model_summary_job(spark, data_dir):
    m = fatality_model(spark, data_dir)
    nb = nb_model_from(m.pipeline)
    import math

    row = (
        int(nb.numClasses),
        nb.getModelType(),
        float(nb.getSmoothing()),
        int(nb.numFeatures),
        int(m.training_rows.count()),
        float(math.exp(nb.pi[1])),
    )
    return spark.createDataFrame(
        [row],
        "num_classes int, model_type string, smoothing double, num_features int, train_rows bigint, prior_fatal double",
    )


def score_scenarios_job(spark, data_dir):
    m = fatality_model(spark, data_dir)
    scen = fill_scenario_features(scenarios_in(spark, data_dir))
    return score(m.pipeline, with_string_features(scen)).select("SCENARIO_ID", "prediction", "p_fatal")


def score_reference_scenario_job(spark, data_dir):
    m = fatality_model(spark, data_dir)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in FEATURES])
    scen = spark.createDataFrame([tuple(DEMO_SCENARIO[c] for c in FEATURES)], schema)
    return score(m.pipeline, scen).select("p_fatal", "prediction")


def area_risk_job(spark, data_dir):
    """Per locality: records, observed fatal share and mean model probability of a fatal outcome."""
    m = fatality_model(spark, data_dir)
    scored = score(m.pipeline, with_string_features(m.split))
    return scored.groupBy("LCLTY_NAME").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("FATALITY_BIN").cast("bigint").alias("fatal_records"),
        (F.sum("FATALITY_BIN") / F.count(F.lit(1))).alias("fatal_share"),
        F.avg("p_fatal").alias("mean_p_fatal"),
    )


def area_risk_grid_job(spark, data_dir):
    m = fatality_model(spark, data_dir)
    keys = ["LCLTY_NAME", "WEATH_COND_DESCR", "ROAD_SURF_COND_DESCR"]
    combos = m.split.select(*keys).distinct()
    scen = combos.select(*[(F.col(c) if c in keys else F.lit(MISSING)).alias(c) for c in FEATURES])
    return score(m.pipeline, scen).select(*keys, "p_fatal")


def search_and_score_job(spark, data_dir, **criteria):
    """Score each distinct 20-feature combination of the records a search finds."""
    m = fatality_model(spark, data_dir)
    pred = search.criteria_predicate(**(criteria or EXAMPLE_SEARCH))
    matching = distinct_records(drop_unused_columns(persons_in(spark, data_dir)).filter(pred))
    prepared = matching.select(*prepare_columns()).select(*FEATURES).distinct()
    scored = score(m.pipeline, with_string_features(prepared))
    return scored.select(
        F.col("DISTRICT_NUM").cast("int").alias("DISTRICT_NUM"), *FEATURES[1:], "prediction", "p_fatal"
    )


def model_roundtrip_job(spark, data_dir):
    """Fit, save, reload in a separate step, and score every scenario with both copies."""
    m = fatality_model(spark, data_dir, refit=True)
    path = job_dir(spark, "model_roundtrip")
    m.pipeline.write().save(path)
    loaded = PipelineModel.load(path)
    scen = with_string_features(fill_scenario_features(scenarios_in(spark, data_dir)))
    a = score(m.pipeline, scen).select("SCENARIO_ID", F.col("p_fatal").alias("p_saved"))
    b = score(loaded, scen).select("SCENARIO_ID", F.col("p_fatal").alias("p_loaded"))
    return a.join(b, "SCENARIO_ID")


# --- cross-validation from sufficient statistics -------------------------------------------

CV_FOLDS = 5
SMOOTHING_GRID = (0.1, 0.5, 1.0, 2.0, 5.0)


def _encoded_with_folds(spark, data_dir, k: int = CV_FOLDS) -> DataFrame:
    m = fatality_model(spark, data_dir)
    encoded = _indexer(m.pipeline).transform(labelled_for_training(m.split))
    return encoded.withColumn("fold", fold_of(["CRASH_NUMB", "PERS_NUMB", "label", *INDEX_COLUMNS]))


def _fold_parameters(encoded: DataFrame, smoothing_values, k: int) -> dict[tuple[float, int], NBParameters]:
    """Model parameters for every (smoothing, held-out fold) from one aggregation."""
    stats = class_statistics(encoded, ["fold"]).collect()  # at most 2 * k rows
    d = len(INDEX_COLUMNS)
    per = {(r["fold"], r["label"]): (r["n"], [float(r[f"s{j}"] or 0.0) for j in range(d)]) for r in stats}
    params = {}
    for f in range(k):
        train = {}
        for label in (0.0, 1.0):
            n = sum(v[0] for (g, lab), v in per.items() if g != f and lab == label)
            sums = [sum(v[1][j] for (g, lab), v in per.items() if g != f and lab == label) for j in range(d)]
            train[label] = (n, sums)
        for s in smoothing_values:
            params[(s, f)] = nb_parameters(train, s)
    return params


def _fold_scores(encoded: DataFrame, params, smoothing_values, k: int) -> DataFrame:
    """One row per (encoded row, smoothing): p_fatal from the model not trained on its fold."""
    entries = []
    for s in smoothing_values:
        expr = None
        for f in range(k):
            z = params[(s, f)].log_odds()
            expr = F.when(F.col("fold") == f, z) if expr is None else expr.when(F.col("fold") == f, z)
        entries.append(F.struct(F.lit(float(s)).alias("smoothing"), p_fatal_from_log_odds(expr).alias("p_fatal")))
    return encoded.select("fold", "label", F.inline(F.array(*entries)))


def cross_validated_metrics_job(spark, data_dir, k: int = CV_FOLDS):
    encoded = _encoded_with_folds(spark, data_dir, k)
    params = _fold_parameters(encoded, (1.0,), k)
    scored = _fold_scores(encoded, params, (1.0,), k).withColumn(
        "prediction", F.when(F.col("p_fatal") > 0.5, 1.0).otherwise(0.0)
    )
    auc = M.area_under_roc(M.threshold_counts(scored, "p_fatal", "label", ["fold"]), ["fold"])
    acc = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    )
    return acc.join(auc, "fold").select(F.col("fold").cast("int"), "test_rows", "area_under_roc", "accuracy")


def smoothing_grid_search_job(spark, data_dir, grid=SMOOTHING_GRID, k: int = CV_FOLDS):
    encoded = _encoded_with_folds(spark, data_dir, k)
    params = _fold_parameters(encoded, grid, k)
    scored = _fold_scores(encoded, params, grid, k)
    auc = M.area_under_roc(M.threshold_counts(scored, "p_fatal", "label", ["smoothing", "fold"]), ["smoothing", "fold"])
    mean = auc.groupBy("smoothing").agg(F.avg("area_under_roc").alias("mean_auc"))
    rows = sorted(mean.collect(), key=lambda r: (-r["mean_auc"], r["smoothing"]))  # one row per grid value
    best = rows[0]["smoothing"]
    return mean.select("smoothing", "mean_auc", (F.col("smoothing") == F.lit(best)).alias("best"))


# --- CSV export ---------------------------------------------------------------------------


def export_cleaned_csv_job(spark, data_dir):
    """Export the prepared rows as headed CSV files, which replace the earlier export at the same place, and read them back.

    The export is written elsewhere and then moved, so its place never holds
    a part of it. The earlier one is moved aside, not deleted.
    """
    from crashrisk.sources.csv_files import read_csv, write_csv
    from crashrisk.workspace import publish

    place = job_dir(spark, "exports", "cleaned_csv")
    written = job_dir(spark, "unpublished_exports")
    write_csv(_prepared(spark, data_dir), written)
    publish(spark, written, place)
    return read_csv(spark, place, PREPARED_SCHEMA)


def exposure_adjusted_area_risk_job(spark, data_dir):
    """Per locality: crash and fatal-crash rates per unit of traffic, beside the fatal share."""
    from crashrisk.operators.exposure import exposure_adjusted_area_risk

    return exposure_adjusted_area_risk(persons_in(spark, data_dir))


def area_condition_scores_job(spark, data_dir):
    """Per locality, weather and road surface: records, observed fatal share and mean model probability.

    Puts the model beside the observed rates of ``area_condition_rates``: a
    combination whose mean probability sits far from its observed share is
    one the model explains poorly. Scoring is a narrow projection; the
    grouping combines map-side.
    """
    m = fatality_model(spark, data_dir)
    keys = ["LCLTY_NAME", "WEATH_COND_DESCR", "ROAD_SURF_COND_DESCR"]
    scored = score(m.pipeline, with_string_features(m.split))
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("FATALITY_BIN") / F.count(F.lit(1))).alias("fatal_share"),
        F.avg("p_fatal").alias("mean_p_fatal"),
    )
