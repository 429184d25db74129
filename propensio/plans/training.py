"""Ready-made training-side queries over a folder of tables: window, cleaning, sample, split, metrics.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame with the workload's defaults
(run date 2026-11-01, so the training window is 2026-09-23..2026-10-23). ``_SQL`` constants state the
same result in plain SQL over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensio.operators import evaluate as ev
from propensio.operators import model as mdl
from propensio.operators import prepare as prep
from propensio.operators import quality
from propensio.operators import sampling as smp
from propensio.plans import sql_fragments as sq
from propensio.plans.defaults import MODEL_VERSION, RUN_DATE, SAMPLE_SALT, SPLIT_SALT, SPLIT_SEED, load
from propensio.plans.training_set import build_training_set, hashed_split, user_split
from propensio.spec import DEFAULT_SPEC, DOUBLE_FEATURES, LABEL, OUTCOMES, RAW_FEATURES, SENDS

WINDOW = "ds BETWEEN DATE '2026-09-23' AND DATE '2026-10-23'"


def _window(spark: SparkSession, folder: str) -> DataFrame:
    return prep.scan_training_window(load(spark, folder, "user_features"), RUN_DATE)


def _training_set(spark: SparkSession, folder: str, fraction: float = 1.0, contacted_only: bool = False) -> DataFrame:
    return build_training_set(load(spark, folder, "user_features"), RUN_DATE, fraction, contacted_only=contacted_only)


def _labelled_columns() -> str:
    """The training-set select list: projection order with the label replaced in place, then ratios."""
    cols = []
    for c in DEFAULT_SPEC.projection:
        if c == LABEL:
            cols.append(f"CAST(CASE WHEN {sq.q(c)} > 0 THEN 1 ELSE 0 END AS BIGINT) AS {sq.q(c)}")
        else:
            cols.append(sq.q(c))
    cols += [sq.q(n) for n in DEFAULT_SPEC.ratio_names]
    return ", ".join(cols)


def _hash_sql(salt: str, *keys: str) -> str:
    parts = " || '|' || ".join([f"'{salt}'"] + list(keys))
    return f"(CAST(('0x' || substr(md5({parts}), 1, 8)) AS BIGINT) / 4294967296.0)"


TRAINING_SET_CTE = f"""{sq.prepared_rows(WINDOW)},
training AS (
  SELECT {_labelled_columns()} FROM prepared
  WHERE next_7d_page_views >= 0 AND next_7d_page_views < 1000
)"""

HASHED_SPLIT_CTE = f"""{TRAINING_SET_CTE},
splitted AS (
  SELECT *, CASE WHEN {_hash_sql(SPLIT_SALT, "user_uuid", "strftime(ds, '%Y-%m-%d')")} < 0.7
                 THEN 'train' ELSE 'test' END AS split
  FROM training
)"""


# --- window and cleaning ------------------------------------------------------------------------------


def training_window(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of the 31-day training window, unchanged."""
    return _window(spark, folder)


TRAINING_WINDOW_SQL = f"SELECT * FROM user_features WHERE {WINDOW}"


def project_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The 44 model-job columns of the training window, in order."""
    return prep.project_inputs(_window(spark, folder))


PROJECT_INPUTS_SQL = f"SELECT {sq.projection_list()} FROM user_features WHERE {WINDOW}"


def fill_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Projected window rows with NULL text replaced by 'U'."""
    return prep.fill_strings(prep.project_inputs(_window(spark, folder)))


FILL_STRINGS_SQL = (
    "SELECT coalesce(user_uuid, 'U') AS user_uuid, ds, coalesce(nine_block_segment, 'U') AS nine_block_segment, "
    + ", ".join(sq.q(c) for c in DEFAULT_SPEC.projection[3:])
    + f" FROM user_features WHERE {WINDOW}"
)


def fill_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Projected window rows with NULL and NaN numbers replaced by 0."""
    return prep.fill_numbers(prep.project_inputs(_window(spark, folder)))


FILL_NUMBERS_SQL = (
    "SELECT user_uuid, ds, nine_block_segment, "
    + sq.filled_columns().split("AS \"nine_block_segment\",", 1)[1]
    + f" FROM user_features WHERE {WINDOW}"
)


def filter_label_range(spark: SparkSession, folder: str) -> DataFrame:
    """Filled window rows whose outcome lies in [0, 1000)."""
    return prep.filter_label_range(prep.clean_rows(_window(spark, folder)))


FILTER_LABEL_RANGE_SQL = f"""
WITH {sq.prepared_rows(WINDOW)}
SELECT * FROM filled WHERE next_7d_page_views >= 0 AND next_7d_page_views < 1000
"""


def add_funnel_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Filled window rows with the four funnel ratios."""
    return prep.add_funnel_ratios(prep.clean_rows(_window(spark, folder)))


ADD_FUNNEL_RATIOS_SQL = f"""
WITH {sq.prepared_rows(WINDOW)}
SELECT * FROM prepared
"""


def binarize_label(spark: SparkSession, folder: str) -> DataFrame:
    """In-range filled window rows with the outcome turned into a 0/1 label."""
    return prep.binarize_label(prep.filter_label_range(prep.clean_rows(_window(spark, folder))))


BINARIZE_LABEL_SQL = f"""
WITH {sq.prepared_rows(WINDOW)}
SELECT {", ".join(f"CAST(CASE WHEN {sq.q(c)} > 0 THEN 1 ELSE 0 END AS BIGINT) AS {sq.q(c)}" if c == LABEL else sq.q(c) for c in DEFAULT_SPEC.projection)}
FROM filled WHERE next_7d_page_views >= 0 AND next_7d_page_views < 1000
"""


def replace_infinite(spark: SparkSession, folder: str) -> DataFrame:
    """Window rows' predicted_cv with plus or minus infinity replaced by 0.0."""
    return prep.replace_infinite_column(_window(spark, folder), "predicted_cv", 0.0)


REPLACE_INFINITE_SQL = f"""
SELECT user_uuid, ds, CASE WHEN abs(predicted_cv) = 'Infinity'::DOUBLE THEN 0.0 ELSE predicted_cv END AS predicted_cv
FROM user_features WHERE {WINDOW}
"""


# --- sampling and training set ------------------------------------------------------------------------


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A random 1% Bernoulli sample of the training window."""
    return smp.sample_rows(_window(spark, folder), 0.01)


def sample_rows_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 1% sample of the training window by a hash of user and day."""
    return smp.sample_rows(_window(spark, folder), 0.01, keys=["user_uuid", "ds"], salt=SAMPLE_SALT)


SAMPLE_ROWS_HASHED_SQL = f"""
SELECT * FROM user_features
WHERE {WINDOW} AND {_hash_sql(SAMPLE_SALT, "coalesce(user_uuid, 'U')", "strftime(ds, '%Y-%m-%d')")} < 0.01
"""


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, labelled training rows with every row sampled (fraction 1.0)."""
    return _training_set(spark, folder)


TRAINING_SET_SQL = f"""
WITH {TRAINING_SET_CTE}
SELECT * FROM training
"""


def training_set_contacted(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows restricted to users mailed in the last 30 days."""
    return _training_set(spark, folder, contacted_only=True)


TRAINING_SET_CONTACTED_SQL = f"""
WITH {sq.prepared_rows(WINDOW + " AND sends_30d > 0")},
training AS (
  SELECT {_labelled_columns()} FROM prepared
  WHERE next_7d_page_views >= 0 AND next_7d_page_views < 1000
)
SELECT * FROM training
"""


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows split 70/30 at random per row, seed 2019."""
    return smp.split_train_test(_training_set(spark, folder), seed=SPLIT_SEED)


def split_train_test_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows split 70/30 by a hash of user and day."""
    return hashed_split(_training_set(spark, folder))


SPLIT_TRAIN_TEST_HASHED_SQL = f"""
WITH {HASHED_SPLIT_CTE}
SELECT * FROM splitted
"""


def split_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows split 70/30 by a hash of the user alone."""
    return user_split(_training_set(spark, folder))


SPLIT_BY_USER_SQL = f"""
WITH {TRAINING_SET_CTE}
SELECT *, CASE WHEN {_hash_sql(SPLIT_SALT, "user_uuid")} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM training
"""


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on each side of the hashed split."""
    return smp.split_counts(split_train_test_hashed(spark, folder))


SPLIT_COUNTS_SQL = f"""
WITH {HASHED_SPLIT_CTE}
SELECT s.split, CAST(count(x.split) AS BIGINT) AS rows
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN splitted x ON x.split = s.split
GROUP BY s.split
"""


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Label balance on each side of the hashed split."""
    return smp.label_balance(split_train_test_hashed(spark, folder))


LABEL_BALANCE_SQL = f"""
WITH {HASHED_SPLIT_CTE},
c AS (SELECT split, next_7d_page_views AS label, count(*) AS rows FROM splitted GROUP BY ALL)
SELECT split, CAST(label AS BIGINT) AS label, CAST(rows AS BIGINT) AS rows,
  rows / sum(rows) OVER (PARTITION BY split) AS share
FROM c
"""


def training_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Checks on the train side that decide whether a fit is meaningful."""
    train, _ = smp.split_sides(split_train_test_hashed(spark, folder))
    return smp.training_guard(train, prep.all_inputs_finite())


def _finite_sql() -> str:
    return " AND ".join(f"isfinite(CAST({sq.q(c)} AS DOUBLE))" for c in DEFAULT_SPEC.model_inputs)


TRAINING_GUARD_SQL = f"""
WITH {HASHED_SPLIT_CTE},
t AS (SELECT *, {_finite_sql()} AS fin FROM splitted WHERE split = 'train')
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fin AND next_7d_page_views = 1) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE fin AND next_7d_page_views = 0) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE NOT fin) AS BIGINT) AS nonfinite_rows,
  CAST(count(*) FILTER (WHERE fin) AS BIGINT) AS fit_rows,
  count(*) FILTER (WHERE fin AND next_7d_page_views = 1) > 0
    AND count(*) FILTER (WHERE fin AND next_7d_page_views = 0) > 0 AS ok
FROM t
"""


# --- data quality -------------------------------------------------------------------------------------

PROFILED = RAW_FEATURES + OUTCOMES + (SENDS,)


def feature_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, NaN, infinite and negative counts per column of the training window, before cleaning."""
    return quality.feature_quality_profile(_window(spark, folder), PROFILED)


def _profile_sql(c: str) -> str:
    x = sq.q(c)
    if c in DOUBLE_FEATURES:
        nan, inf = f"isnan({x})", f"isinf({x})"
    else:
        nan = inf = "false"
    fin = f"({x} IS NOT NULL AND NOT {nan} AND NOT {inf})"
    return (
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {x} IS NULL) AS BIGINT) AS nulls, "
        f"CAST(count(*) FILTER (WHERE {nan}) AS BIGINT) AS nans, "
        f"CAST(count(*) FILTER (WHERE {inf}) AS BIGINT) AS infinities, "
        f"CAST(count(*) FILTER (WHERE {fin} AND {x} < 0) AS BIGINT) AS negatives, "
        f"CAST(min({x}) FILTER (WHERE {fin}) AS DOUBLE) AS minimum, "
        f"CAST(max({x}) FILTER (WHERE {fin}) AS DOUBLE) AS maximum "
        f"FROM window_rows"
    )


FEATURE_QUALITY_PROFILE_SQL = (
    f"WITH window_rows AS (SELECT * FROM user_features WHERE {WINDOW})\n"
    + "\nUNION ALL\n".join(_profile_sql(c) for c in PROFILED)
)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user and day: the latest load wins over restatements and repeats."""
    return quality.latest_snapshot(load(spark, folder, "user_features"))


def late_snapshot_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: stored rows, rows loaded late, and the latest load time."""
    return quality.late_snapshot_days(load(spark, folder, "user_features"))


LATE_SNAPSHOT_DAYS_SQL = """
SELECT ds, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE CAST(timezone('UTC', load_ts) AS DATE) > ds + INTERVAL 1 DAY) AS BIGINT) AS late_rows,
  max(load_ts) AS max_load_ts
FROM user_features GROUP BY ds
"""


# --- curve areas --------------------------------------------------------------------------------------

_AUC_SQL_TAIL = """
pts AS (SELECT round(s, 12) AS s, sum(y) AS pos, count(*) - sum(y) AS neg FROM curve_input GROUP BY 1),
cum AS (
  SELECT pos, neg,
    sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
    sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM pts
),
curve_terms AS (
  SELECT pos, neg, tp, fp, tp - pos AS tp0, fp - neg AS fp0,
    tp / (tp + fp) AS prec
  FROM cum
),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM pts),
areas AS (
  SELECT
    CASE WHEN any_value(P) > 0 AND any_value(N) > 0
         THEN sum(neg * (tp + tp0)) / (2.0 * any_value(P) * any_value(N)) END AS area_under_roc,
    CASE WHEN any_value(P) > 0
         THEN sum(pos * (prec + CASE WHEN tp0 + fp0 = 0 THEN prec ELSE tp0 / (tp0 + fp0) END) / 2.0) / any_value(P) END
      AS area_under_pr
  FROM curve_terms CROSS JOIN tot
)"""


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of page_views_7d against the engagement label over the training set."""
    return ev.area_under_roc(_training_set(spark, folder), "page_views_7d", LABEL)


AREA_UNDER_ROC_SQL = f"""
WITH {TRAINING_SET_CTE},
curve_input AS (SELECT CAST(page_views_7d AS DOUBLE) AS s, next_7d_page_views AS y FROM training),
{_AUC_SQL_TAIL}
SELECT area_under_roc FROM areas
"""


def area_under_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Exact precision-recall area of page_views_7d against the engagement label."""
    return ev.area_under_pr(_training_set(spark, folder), "page_views_7d", LABEL)


AREA_UNDER_PR_SQL = f"""
WITH {TRAINING_SET_CTE},
curve_input AS (SELECT CAST(page_views_7d AS DOUBLE) AS s, next_7d_page_views AS y FROM training),
{_AUC_SQL_TAIL}
SELECT area_under_pr FROM areas
"""


def area_under_roc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area from a curve reduced to at most 1000 points."""
    return ev.area_under_roc_binned(_training_set(spark, folder), "page_views_7d", LABEL)


def _holdout(spark: SparkSession, folder: str, split: DataFrame) -> DataFrame:
    model = mdl.load_published_model(load(spark, folder, "model_params"), MODEL_VERSION)
    _, test = smp.split_sides(split)
    scored = mdl.predict_fixed(test, model, keep=[LABEL])
    return ev.metrics_long(scored, "positive_probability", LABEL)


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Both curve areas of the published model on the test side of the hashed split."""
    return _holdout(spark, folder, split_train_test_hashed(spark, folder))


def _holdout_sql(split_cte: str) -> str:
    return f"""
WITH {split_cte},
numbered AS (SELECT *, row_number() OVER () AS rid, {sq.input_list()} AS x FROM splitted WHERE split = 'test'),
{sq.fixed_weight_scores("numbered", MODEL_VERSION)},
curve_input AS (SELECT positive_probability AS s, next_7d_page_views AS y FROM scores),
{_AUC_SQL_TAIL}
SELECT 'area_under_roc' AS metric, area_under_roc AS value FROM areas
UNION ALL SELECT 'area_under_pr', area_under_pr FROM areas
"""


HOLDOUT_METRICS_SQL = _holdout_sql(HASHED_SPLIT_CTE)


def holdout_metrics_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Both curve areas of the published model on the test side of the split by user."""
    return _holdout(spark, folder, split_by_user(spark, folder))


HOLDOUT_METRICS_BY_USER_SQL = _holdout_sql(
    f"""{TRAINING_SET_CTE},
splitted AS (
  SELECT *, CASE WHEN {_hash_sql(SPLIT_SALT, "user_uuid")} < 0.7 THEN 'train' ELSE 'test' END AS split
  FROM training
)"""
)

