"""Model training jobs: candidates, early stopping, cross-validation, search and selection.

Every job splits cleaned, labelled customers reproducibly, fits its transforms
on the training rows only and saves what it fits under a fresh folder of the
shared work root.
"""

from __future__ import annotations

import itertools
import json
import math
import random
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.operators import encode, evaluate, linear, releases, split, train
from churnforge.operators.boosting import staged_auc, stopping_round
from churnforge.operators.features import FEATURE_COLUMNS, with_features
from churnforge.plans import scoring
from churnforge.plans.datasets import merge_churn_outcomes, split_customers, stored_split_customers, time_ordered_splits
from churnforge.session import run_folder, standing_folder

KEY = spec.ID_COLUMN
OUT = (KEY, "label")


def _splits(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    sp = split_customers(spark, root).cache()
    return (sp.where(F.col("split") == "train"), sp.where(F.col("split") == "validation"),
            sp.where(F.col("split") == "test"))


def _auc_of(scored: DataFrame) -> float | None:
    return evaluate.auc(scored, []).first()["auc"]


def _scored(bundle: train.Bundle, rows: DataFrame) -> DataFrame:
    return train.probabilities(bundle.model, rows, [KEY, F.col("label").cast("int").alias("label")])


def fit_logistic(train_rows: DataFrame, C: float = 1.0) -> train.Bundle:
    tf = train.fit_transforms(train_rows, "linear")
    return train.fit_bundle(train_rows, tf, train.logistic(float(train_rows.count()), C))


def fit_forest(train_rows: DataFrame, **params) -> train.Bundle:
    tf = train.fit_transforms(train_rows, "tree")
    return train.fit_bundle(train_rows, tf, train.forest(**params))


def fit_boosted(train_rows: DataFrame, validation: DataFrame | None = None, preset: str = "default",
                **overrides) -> train.Bundle:
    """Boosted trees, stopping early on the validation rows' loss when they are given."""
    tf = train.fit_transforms(train_rows, "tree")
    if validation is None:
        return train.fit_bundle(train_rows, tf, train.boosted(preset, **overrides), native_categories=True)
    rows = (train_rows.withColumn("is_validation", F.lit(False))
            .unionByName(validation.withColumn("is_validation", F.lit(True))))
    est = train.boosted(preset, validationIndicatorCol="is_validation", validationTol=1e-4, **overrides)
    return train.fit_bundle(rows, tf, est, native_categories=True, weights_from=train_rows)


def _saved(spark: SparkSession, job: str, bundle: train.Bundle, metrics: dict | None = None) -> str:
    path = run_folder(spark, job)
    train.save_bundle(spark, bundle, path, metrics)
    return path


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic regression, balanced weights, C = 1; test-split probabilities."""
    tr, _, te = _splits(spark, root)
    bundle = fit_logistic(tr)
    _saved(spark, "train_logistic", bundle)
    return _scored(bundle, te)


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 300 trees, depth 16, two rows per leaf, balanced weights; test probabilities."""
    tr, _, te = _splits(spark, root)
    bundle = fit_forest(tr)
    _saved(spark, "train_forest", bundle)
    return _scored(bundle, te)


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees, default preset (up to 500 rounds at 0.05, depth 6, 254 bins, native categories)."""
    tr, va, te = _splits(spark, root)
    bundle = fit_boosted(tr, va)
    _saved(spark, "train_boosted", bundle)
    return _scored(bundle, te)


def early_stopping(spark: SparkSession, root: str, patience: int = 50, min_delta: float = 0.001,
                   max_rounds: int = 500, first_rounds: int = 100) -> DataFrame:
    """Validation AUC after every boosting round; stop after ``patience`` rounds without gain.

    Boosting with full sampling is deterministic, so a longer fit extends a
    shorter one round for round: rounds are fitted in doubling chunks until the
    stopping round is known, and the kept model is cut at the best round.
    """
    tr, va, _ = _splits(spark, root)
    tf = train.fit_transforms(tr, "tree")
    rounds = min(first_rounds, max_rounds)
    while True:
        bundle = train.fit_bundle(tr, tf, train.boosted("default", maxIter=rounds), native_categories=True)
        folder = run_folder(spark, "early_stopping")
        bundle.model.stages[-1].save(f"{folder}/boosted")
        features = PipelineModel(stages=bundle.model.stages[:-1]).transform(va)
        aucs = {r["round"]: r["validation_auc"] for r in
                staged_auc(spark, f"{folder}/boosted", features).collect()}
        series = [aucs.get(r) for r in range(1, rounds + 1)]
        last, decided = stopping_round(series, patience, min_delta)
        if decided or rounds >= max_rounds:
            break
        rounds = min(rounds * 2, max_rounds)
    stop = min(last + patience, max_rounds, rounds)
    kept = series[:stop]
    best = max(range(stop), key=lambda i: (kept[i] if kept[i] is not None else -1.0, -i)) + 1
    *prepare, boosted = bundle.model.stages
    bundle.model = PipelineModel(stages=[*prepare, train.first_rounds(boosted, best)])
    bundle.metadata["params"]["maxIter"] = best
    _saved(spark, "early_stopping_model", bundle, {"best_round": best, "validation_auc": kept[best - 1]})
    rows = [(r, kept[r - 1], r == best) for r in range(1, stop + 1)]
    return spark.createDataFrame(rows, "round int, validation_auc double, best boolean")


def cross_validate(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Out-of-fold probabilities of the logistic candidate over the five stratified folds.

    Each fold's model (transforms included) is fitted on the training customers
    outside the fold. Per-fold metrics and their mean are written next to the
    predictions.
    """
    tr, _, _ = _splits(spark, root)
    folded = split.assign_folds(tr, k).cache()
    parts = []
    for fold in range(k):
        bundle = fit_logistic(folded.where(F.col("fold") != fold))
        held = folded.where(F.col("fold") == fold)
        parts.append(train.probabilities(bundle.model, held,
                                         [KEY, F.lit(fold).alias("fold"),
                                          F.col("label").cast("int").alias("label")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.cache()
    metrics = evaluate.model_metrics(out, ["fold"])
    mean = metrics.agg(*[F.avg(c).alias(c) for c in ("auc", "accuracy", "precision", "recall", "f1", "brier")])
    folder = run_folder(spark, "cross_validate")
    metrics.write.parquet(f"{folder}/fold_metrics")
    mean.write.parquet(f"{folder}/mean_metrics")
    return out.select(KEY, F.col("fold").cast("int"), "label", "probability")


def train_churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the three candidates, choose on validation AUC, test once, save the bundle."""
    tr, va, te = _splits(spark, root)
    candidates = {
        "logistic_regression": lambda: fit_logistic(tr),
        "random_forest": lambda: fit_forest(tr),
        "boosted_trees": lambda: fit_boosted(tr, va),
    }
    fitted, val_auc = {}, {}
    for name, fit in candidates.items():
        fitted[name] = fit()
        val_auc[name] = _auc_of(_scored(fitted[name], va))
    chosen = max(val_auc, key=lambda n: (val_auc[n] if val_auc[n] is not None else -1.0, n))
    bundle = fitted[chosen]
    validation_scores = _scored(bundle, va)
    tuned = evaluate.tune_threshold(validation_scores, []).first()
    bundle.threshold = float(tuned["threshold"]) if tuned else 0.5
    bundle.metadata["threshold"] = bundle.threshold
    bundle.metadata["model_name"] = chosen
    test_scores = _scored(bundle, te).cache()
    test_auc = _auc_of(test_scores)
    _saved(spark, "churn_model", bundle, {"validation_auc": val_auc, "test_auc": test_auc})
    return test_scores.withColumn("model_name", F.lit(chosen))


def retrain_on_outcomes(spark: SparkSession, root: str, registry: str | None = None) -> DataFrame:
    """Retrain on observed outcomes, test on the latest ones against the production model, and
    release the new model only if it passes.

    The new model learns from all but the last of six blocks of outcomes in time and is tested on
    that one. It is released in ``registry`` if its AUC beats the production model's and it meets
    the promotion floors at a threshold of 0.5; otherwise the model released before stays current.
    """
    registry = registry or standing_folder(spark, "models", root)
    last = time_ordered_splits(spark, root).where("fold = 5").select(KEY, "role")
    labels = merge_churn_outcomes(spark, root).select(KEY, F.col("churned").alias("label"))
    known = scoring.scorable(spark, root).drop(spec.TARGET_COLUMN).join(last, KEY).join(labels, KEY).cache()
    test = known.where("role = 'test'").drop("role")
    bundle = fit_logistic(known.where("role = 'train'").drop("role"))

    new = _scored(bundle, test).cache()
    production = linear.score(scoring.production_model(spark, root), test, keep=["label"]).withColumnRenamed("churn_probability", "probability")
    new_auc, old_auc = _auc_of(new), _auc_of(production)
    rates = evaluate.classification_metrics(new, [], 0.5).select("recall", "precision").first()
    floors = spec.PROMOTION_FLOORS
    better = new_auc is not None and old_auc is not None and new_auc > old_auc
    promoted = better and new_auc >= floors["auc"] and all((rates[m] or 0.0) >= floors[m] for m in ("recall", "precision"))
    metrics = {"auc": new_auc, "production_auc": old_auc, **(rates.asDict() if rates else {}), "promoted": promoted}
    version = releases.register_model(spark, registry, bundle, metrics)
    if promoted:
        releases.release(spark, registry, version, metrics)

    saved = _scored(releases.registered_model(spark, registry, version), test)
    return production.select(KEY, "label", F.col("probability").alias("production_probability")).join(
        saved.select(KEY, F.col("probability").alias("retrained_probability")), KEY).withColumns(
        {"better": F.lit(better), "promoted": F.lit(promoted)})


# Search spaces per candidate: ("log", lo, hi) log-uniform, ("int", lo, hi) uniform
# integers, or a list of choices.
SEARCH_SPACES = {
    "logistic_regression": {"C": ("log", 1e-3, 1e2)},
    "random_forest": {"numTrees": [50, 100, 200, 300], "maxDepth": [6, 10, 16],
                      "minInstancesPerNode": [1, 2, 5]},
    "boosted_trees": {"maxIter": [50, 100, 200], "maxDepth": [3, 5, 6], "stepSize": ("log", 0.02, 0.2)},
}


def _draw(space: dict, rng: random.Random) -> dict:
    out = {}
    for name, dom in space.items():
        if isinstance(dom, list):
            out[name] = rng.choice(dom)
        elif dom[0] == "log":
            out[name] = 10 ** rng.uniform(math.log10(dom[1]), math.log10(dom[2]))
        else:
            out[name] = rng.randint(dom[1], dom[2])
    return out


def _grid(space: dict) -> list[dict]:
    axes = []
    for name, dom in space.items():
        if isinstance(dom, list):
            axes.append([(name, v) for v in dom])
        elif dom[0] == "log":
            lo, hi = math.log10(dom[1]), math.log10(dom[2])
            axes.append([(name, 10 ** (lo + (hi - lo) * i / 4)) for i in range(5)])
        else:
            axes.append([(name, v) for v in range(dom[1], dom[2] + 1)])
    return [dict(c) for c in itertools.product(*axes)]


def search(spark: SparkSession, root: str, candidate: str, n_trials: int = 100, method: str = "random",
           timeout: float = 3600.0, patience: int = 20, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Grid or seeded random search of one candidate, maximising validation AUC under the floors.

    Transforms are fitted once on the training rows and the assembled rows are
    cached; each trial is a distributed MLlib fit. Trials run ``parallelism`` at a
    time and stop at ``n_trials``, after ``timeout`` seconds, or after
    ``patience`` trials without a better feasible AUC. A trial is feasible when
    its F1-best threshold meets the recall and precision floors; infeasible
    trials rank after feasible ones.
    """
    tr, va, _ = _splits(spark, root)
    family = "linear" if candidate == "logistic_regression" else "tree"
    tf = train.fit_transforms(tr, family)
    prep = PipelineModel(stages=[SQLTransformer(statement=tf.statement()),
                                 VectorAssembler(inputCols=tf.feature_names(), outputCol="features")])
    tr_x = train.right_sized(train.with_weights(
        prep.transform(tr).withColumn("label", F.col("label").cast("double"))).select(KEY, "label", "weight", "features"))
    va_x = prep.transform(va).select(KEY, F.col("label").cast("int").alias("label"), "features").cache()
    n = float(tr_x.count())
    va_x.count()
    space = SEARCH_SPACES[candidate]
    if method == "grid":
        grid = _grid(space)
        count = min(n_trials, len(grid))
        trials = [grid[k * len(grid) // count] for k in range(count)]  # spread over the whole grid
    else:
        rng = random.Random(seed)
        trials = [_draw(space, rng) for _ in range(n_trials)]

    def estimator(params: dict):
        if candidate == "logistic_regression":
            return train.logistic(n, params["C"])
        if candidate == "random_forest":
            return train.forest(num_trees=params["numTrees"], max_depth=params["maxDepth"],
                                min_leaf=params["minInstancesPerNode"])
        return train.boosted("default", maxIter=params["maxIter"], maxDepth=params["maxDepth"],
                             stepSize=params["stepSize"])

    def run(item):
        i, params = item
        model = train.fit_classifier(estimator(params), tr_x)
        scored = model.transform(va_x).select("label", vector_to_array("probability")[1].alias("probability"))
        a = evaluate.auc(scored, []).first()["auc"]
        t = evaluate.tune_threshold(scored, [], spec.PROMOTION_FLOORS["recall"],
                                    spec.PROMOTION_FLOORS["precision"]).first()
        return dict(candidate=candidate, trial=i, params=json.dumps(params), auc=a, threshold=t["threshold"],
                    recall=t["recall"], precision=t["precision"], feasible=bool(t["feasible"]))

    results, best, since, start = [], -math.inf, 0, time.time()
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for lo in range(0, len(trials), parallelism):
            for r in pool.map(run, list(enumerate(trials))[lo:lo + parallelism]):
                results.append(r)
                score = r["auc"] if (r["feasible"] and r["auc"] is not None) else -math.inf
                best, since = (score, 0) if score > best else (best, since + 1)
            if since >= patience or time.time() - start > timeout:
                break
    return spark.createDataFrame(results, TRIALS_SCHEMA)


TRIALS_SCHEMA = ("candidate string, trial int, params string, auc double, threshold double, "
                 "recall double, precision double, feasible boolean")


def hyperparameter_search(spark: SparkSession, root: str, trials_per_candidate: int = 6,
                          timeout_per_candidate: float = 240.0, method: str = "random") -> DataFrame:
    """Search every candidate's space within a trial and time budget; all trials, ranked.

    rank orders trials within their candidate: feasible first, then AUC, then
    trial number. ``best`` marks each candidate's top trial.
    """
    out = None
    for candidate in SEARCH_SPACES:
        part = search(spark, root, candidate, n_trials=trials_per_candidate, method=method,
                      timeout=timeout_per_candidate)
        out = part if out is None else out.unionByName(part)
    w = Window.partitionBy("candidate").orderBy(F.col("feasible").desc(), F.col("auc").desc_nulls_last(),
                                                F.col("trial"))
    ranked = out.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("best", F.col("rank") == 1)


SELECTION_FEATURES = tuple(spec.SCORING_FIELDS) + FEATURE_COLUMNS


def _selection_matrix(tr: DataFrame) -> tuple[DataFrame, list[str]]:
    """Training rows with filled values, the seven features and ordinal codes, one column per feature."""
    fills = encode.fit_fill_values(tr)
    filled = with_features(fills.apply(tr.select(KEY, "label", *spec.CUSTOMER_COLUMNS)))
    categorical = [c for c in SELECTION_FEATURES if c in spec.CATEGORICAL_FEATURES or c == "tenure_group"]
    vocab = encode.fit_vocabulary(filled, categorical)
    cols = []
    for c in SELECTION_FEATURES:
        if c in categorical:
            cols.append(vocab.ordinal_code(c).cast("double").alias(c))
        else:
            cols.append(F.col(c).cast("double").alias(c))
    return filled.select(KEY, F.col("label").cast("double").alias("label"), *cols), list(SELECTION_FEATURES)


def importance_selection(spark: SparkSession, root: str, threshold: float = 0.005,
                         k_best: int | None = None) -> DataFrame:
    """Forest impurity importance per input feature; keep those at or above the threshold."""
    from churnforge.operators.selection import select_top
    tr, _, _ = _splits(spark, root)
    matrix, names = _selection_matrix(tr)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(matrix)
    model = train.fit_classifier(train.forest(), train.right_sized(train.with_weights(assembled)))
    imp = model.featureImportances.toArray()
    table = spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)],
                                  "feature string, importance double")
    return select_top(table, threshold, k_best)


def recursive_feature_elimination(spark: SparkSession, root: str, keep: int = 5, step: int = 1) -> DataFrame:
    """Refit logistic regression, dropping the weakest source feature each round until ``keep`` remain.

    Inputs are one-hot encoded and standard-scaled on the training rows; a
    feature's strength is the Euclidean norm of its columns' coefficients.
    Output: feature, rank (1 for the survivors, then by reverse elimination),
    eliminated_round (null for survivors).
    """
    tr, _, _ = _splits(spark, root)
    tf = train.fit_transforms(tr, "linear")
    prep = SQLTransformer(statement=tf.statement())
    base = train.right_sized(train.with_weights(prep.transform(tr).withColumn("label", F.col("label").cast("double"))))
    n = float(base.count())
    groups = {c: [f for f in tf.vocab.one_hot_names(True) if f.startswith(f"{c}__")] for c in tf.categorical}
    groups.update({c: [f"n__{c}"] for c in tf.numeric})
    remaining = [c for c in groups if groups[c]]
    eliminated: list[tuple[str, int]] = []
    round_no = 0
    while len(remaining) > keep:
        round_no += 1
        cols = [f for c in remaining for f in groups[c]]
        x = VectorAssembler(inputCols=cols, outputCol="features").transform(base)
        coef = train.logistic(n).fit(x).coefficients.toArray()
        pos = dict(zip(cols, coef))
        strength = {c: math.sqrt(sum(pos[f] ** 2 for f in groups[c])) for c in remaining}
        for c in sorted(remaining, key=lambda c: (strength[c], c))[:min(step, len(remaining) - keep)]:
            remaining.remove(c)
            eliminated.append((c, round_no))
    rows = [(c, 1, None) for c in sorted(remaining)]
    rows += [(c, len(remaining) + i + 1, r) for i, (c, r) in enumerate(reversed(eliminated))]
    return spark.createDataFrame(rows, "feature string, rank int, eliminated_round int")


def prepare_model_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Clean, split, impute, clip, engineer, encode and scale; write train, validation and test.

    Every transform is fitted on the training rows only (linear family with IQR
    clipping) and applied to all three splits; the result is written partitioned
    by split and read back.
    """
    sp = stored_split_customers(spark, root)
    tr = sp.where(F.col("split") == "train")
    tf = train.fit_transforms(tr, "linear", clip=True)
    prepared = SQLTransformer(statement=tf.statement()).transform(sp).select(
        KEY, "split", F.col("label").cast("int").alias("label"), *tf.feature_names())
    folder = run_folder(spark, "model_datasets")
    prepared.write.partitionBy("split").parquet(folder)
    return spark.read.parquet(folder)


def _oversampling_input(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with filled inputs: numbers as doubles, categories as text."""
    tr, _, _ = _splits(spark, root)
    fills = encode.fit_fill_values(tr)
    filled = fills.apply(tr.select(KEY, F.col("label").cast("int").alias("label"), *spec.SCORING_FIELDS))
    return filled.select(KEY, "label", *[F.col(c).cast("double").alias(c) if c in spec.NUMERIC_FEATURES
                                         else F.col(c).cast("string").alias(c) for c in spec.SCORING_FIELDS])


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Training rows plus synthetic churners between each churner and its five nearest churners."""
    from churnforge.operators.oversample import smote
    return smote(_oversampling_input(spark, root), k=5)


def adasyn_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Training rows plus synthetic churners, more of them where churners sit among non-churners."""
    from churnforge.operators.oversample import adasyn
    return adasyn(_oversampling_input(spark, root), k=5)


def explain_boosted_model(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """TreeSHAP explanations of the boosted candidate for every test customer.

    The model (default preset, early-stopped on the validation rows) is saved;
    its trees are read back and explained in log-odds. Output: customerID,
    churn_probability, base_value and the k strongest signed source features.
    """
    from churnforge.operators.boosting import read_trees
    from churnforge.operators.linear import top_contributions
    from churnforge.operators.treeshap import explain_trees
    tr, va, te = _splits(spark, root)
    bundle = fit_boosted(tr, va)
    folder = _saved(spark, "explained_boosted", bundle)
    trees, weights = read_trees(spark, f"{folder}/model/stages/{len(bundle.model.stages) - 1}_"
                                       f"{bundle.model.stages[-1].uid}")
    feats = PipelineModel(stages=bundle.model.stages[:-1]).transform(te)
    names = bundle.metadata["features"]
    shap = explain_trees(feats, trees, weights, "boosted", names, KEY)
    probs = _scored(bundle, te).select(KEY, F.col("probability").alias("churn_probability"))
    return (shap.join(probs, KEY)
            .select(KEY, "churn_probability", "base_value",
                    top_contributions(F.col("contributions"), k).alias("top_features")))
