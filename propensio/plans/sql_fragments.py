"""SQL text shared by the reference SQL of several queries (standard SQL over the tables as views).

The reference SQL states what a query returns in the plainest form (global windows, row-by-row
predicates); tests run it on DuckDB over the same tables and compare with the Spark plans.
"""

from __future__ import annotations

from propensio.spec import DEFAULT_SPEC, DOUBLE_FEATURES, SEGMENT

_SPEC = DEFAULT_SPEC


def q(name: str) -> str:
    """A quoted identifier."""
    return f'"{name}"'


def filled_columns(prefix: str = "") -> str:
    """The projection with NULL text as 'U' and NULL or NaN numbers as 0."""
    out = []
    for c in _SPEC.projection:
        src = f"{prefix}{q(c)}"
        if c in ("user_uuid", SEGMENT):
            out.append(f"coalesce({src}, 'U') AS {q(c)}")
        elif c == "ds":
            out.append(f"{src} AS ds")
        elif c in DOUBLE_FEATURES:
            out.append(f"CASE WHEN {src} IS NULL OR isnan({src}) THEN 0.0 ELSE {src} END AS {q(c)}")
        else:
            out.append(f"coalesce({src}, 0) AS {q(c)}")
    return ",\n  ".join(out)


def ratio_columns() -> str:
    """The four funnel ratios, 0.0 for a zero denominator."""
    return ",\n  ".join(
        f"coalesce(CAST({q(n)} AS DOUBLE) / nullif(CAST({q(d)} AS DOUBLE), 0.0), 0.0) AS {q(name)}"
        for name, n, d in _SPEC.ratios
    )


def projection_list() -> str:
    return ", ".join(q(c) for c in _SPEC.projection)


def prepared_rows(where: str) -> str:
    """Rows of ``user_features`` matching ``where``, filled, projected, with ratios: ``filled`` then ``prepared``."""
    return f"""filled AS (
  SELECT
  {filled_columns()}
  FROM user_features
  WHERE {where}
),
prepared AS (
  SELECT *,
  {ratio_columns()}
  FROM filled
)"""


def input_list(alias: str = "") -> str:
    """The 41 model inputs of a row as a DuckDB list, in vector order."""
    return "[" + ", ".join(f"CAST({alias}{q(c)} AS DOUBLE)" for c in _SPEC.model_inputs) + "]"


def audience_rows(brand: str = "test") -> str:
    """``audience(consumer_id)``: current brand users with open active subscriptions, minus rested keys."""
    return f"""users AS (
  SELECT uuid AS consumer_id, true_user_key FROM dim_user
  WHERE status = 'active' AND current_ind = 1 AND user_brand_affiliation = '{brand}' AND uuid IS NOT NULL
),
subs AS (
  SELECT user_key FROM dim_subscriber_history WHERE status = 'active' AND valid_date_end_key = 99991231
),
rested AS (
  SELECT user_key FROM dim_rested_sub_history WHERE rested_ind = 1 AND valid_date_end = DATE '9999-12-31'
),
audience AS (
  SELECT u.consumer_id FROM users u JOIN subs s ON u.true_user_key = s.user_key
  WHERE NOT EXISTS (SELECT 1 FROM rested r WHERE r.user_key = u.true_user_key)
)"""


def fixed_weight_scores(rows: str, version: str, rid: str = "rid") -> str:
    """``scores``: rows of CTE ``rows`` (with a unique ``rid``) scored with a published parameter version.

    The margin is built by joining each row's input list with the parameter rows, one term per input.
    """
    return f"""params AS (
  SELECT DISTINCT feature_index, train_min, train_max, weight, intercept FROM model_params
  WHERE model_version = '{version}'
),
terms AS (
  SELECT r.{rid},
    sum(CASE WHEN p.weight = 0 THEN 0.0
             WHEN p.train_max = p.train_min THEN p.weight * 0.5
             ELSE p.weight * ((r.x[p.feature_index + 1] - p.train_min) / (p.train_max - p.train_min)) END) AS s,
    any_value(p.intercept) AS b
  FROM {rows} r CROSS JOIN params p
  GROUP BY r.{rid}
),
scores AS (
  SELECT r.*, t.b + t.s AS raw_margin, 1.0 / (1.0 + exp(-(t.b + t.s))) AS positive_probability
  FROM {rows} r JOIN terms t ON r.{rid} = t.{rid}
)"""


def decile_of(prob: str = "positive_probability", partition: str = "") -> str:
    """Percent-rank decile with integer arithmetic, ranking on the probability rounded to 12 places."""
    over_n = f"OVER ({partition})" if partition else "OVER ()"
    over_r = f"OVER ({partition} ORDER BY round({prob}, 12))"
    return (
        f"CASE WHEN count(*) {over_n} = 1 THEN CAST(0 AS BIGINT) ELSE "
        f"CAST(least(9, (10 * (rank() {over_r} - 1)) // (count(*) {over_n} - 1)) AS BIGINT) END"
    )
