"""Column roles of the feature snapshot and the fixed layouts of every table the jobs read or write.

One frozen ``FeatureSpec`` is shared by training and scoring so that both prepare rows in exactly the
same way: the same projection, the same fills, the same funnel ratios and the same model-input order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 39 raw model inputs, in the order the model's input vector uses (also the table's column order).
RAW_FEATURES: tuple[str, ...] = (
    "days_since_subscription",
    "opens_30d",
    "clicks_30d",
    "unsubs_180d",
    "purchases_30d",
    "nob_30d",
    "page_views",
    "unique_deal_views",
    "unique_buy_button_clks",
    "unique_cart_chkout_views",
    "total_nob_30d",
    "total_gp_30d",
    "total_purchases_30d",
    "total_pds_purchased",
    "total_ils_purchases_30d",
    "push_nob_30d",
    "visits_app_30d",
    "visits_web_30d",
    "visits_touch_30d",
    "l2_fd_visits_30",
    "l2_ttd_visits_30",
    "l2_retail_visits_30",
    "l2_hbw_visits_30",
    "l2_ha_visits_30",
    "l2_goods_visits",
    "l2_travel_visits_30",
    "predicted_cv",
    "customer_savings_365d",
    "days_since_last_purchase_web",
    "days_since_last_purchase_app",
    "page_views_7d",
    "deal_views_7d",
    "bb_clicks_7d",
    "cart_chkout_7d",
    "search_page_views",
    "page_views_1d",
    "deal_views_1d",
    "bb_clicks_1d",
    "cart_chkout_1d",
)

# Raw inputs stored as doubles; every other raw input is a bigint count.
DOUBLE_FEATURES: frozenset[str] = frozenset(
    {
        "nob_30d",
        "total_nob_30d",
        "total_gp_30d",
        "push_nob_30d",
        "predicted_cv",
        "customer_savings_365d",
    }
)

# Funnel ratios: name -> (numerator, denominator). All four are computed; the first two feed the model.
FUNNEL_RATIOS: tuple[tuple[str, str, str], ...] = (
    ("page_view_ctr_7d", "deal_views_7d", "page_views_7d"),
    ("deal_view_ctr_7d", "bb_clicks_7d", "deal_views_7d"),
    ("bbctr_7d", "cart_chkout_7d", "bb_clicks_7d"),
    ("search_dv_rate", "deal_views_7d", "search_page_views"),
)

LABEL = "next_7d_page_views"
OUTCOMES: tuple[str, ...] = ("next_7d_page_views", "next_7d_opens")
KEYS: tuple[str, ...] = ("user_uuid", "ds")
SEGMENT = "nine_block_segment"
SENDS = "sends_30d"
LOAD_TS = "load_ts"
PLACEHOLDER_UUID = "00000000-0000-0000-0000-000000000000"


def _projection() -> tuple[str, ...]:
    # user_uuid, ds, segment, the raw inputs up to search_page_views, the outcomes, then the 1-day counts.
    cut = RAW_FEATURES.index("search_page_views") + 1
    return KEYS + (SEGMENT,) + RAW_FEATURES[:cut] + OUTCOMES + RAW_FEATURES[cut:]


@dataclass(frozen=True)
class FeatureSpec:
    """Everything the two jobs must agree on about the feature snapshot."""

    raw_features: tuple[str, ...] = RAW_FEATURES
    ratios: tuple[tuple[str, str, str], ...] = FUNNEL_RATIOS
    model_ratios: tuple[str, ...] = ("page_view_ctr_7d", "deal_view_ctr_7d")
    label: str = LABEL
    projection: tuple[str, ...] = field(default_factory=_projection)
    string_fill: str = "U"
    number_fill: int = 0
    contact_column: str = SENDS
    label_range: tuple[int, int] = (0, 1000)

    @property
    def model_inputs(self) -> tuple[str, ...]:
        """The 41 model inputs in vector order: raw inputs, then the modelled ratios."""
        return self.raw_features + self.model_ratios

    @property
    def ratio_names(self) -> tuple[str, ...]:
        return tuple(name for name, _, _ in self.ratios)


DEFAULT_SPEC = FeatureSpec()


def _feature_type(name: str) -> T.DataType:
    return T.DoubleType() if name in DOUBLE_FEATURES else T.LongType()


def user_features_schema() -> T.StructType:
    """Declared schema of the daily snapshot table (46 columns, in stored order)."""
    fields = [T.StructField("user_uuid", T.StringType()), T.StructField("ds", T.DateType())]
    fields.append(T.StructField(SEGMENT, T.StringType()))
    cut = RAW_FEATURES.index("search_page_views") + 1
    fields += [T.StructField(c, _feature_type(c)) for c in RAW_FEATURES[:cut]]
    fields += [T.StructField(c, T.LongType()) for c in OUTCOMES]
    fields += [T.StructField(c, _feature_type(c)) for c in RAW_FEATURES[cut:]]
    fields.append(T.StructField(SENDS, T.LongType()))
    fields.append(T.StructField(LOAD_TS, T.TimestampType()))
    return T.StructType(fields)


SCORE_COLUMNS: tuple[str, ...] = (
    "user_uuid",
    SEGMENT,
    "total_purchases_30d",
    "total_gp_30d",
    "next_7d_page_views",
    "prediction",
    "positive_probability",
    "prob_decile",
    "ds",
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("user_uuid", T.StringType()),
        T.StructField(SEGMENT, T.StringType()),
        T.StructField("total_purchases_30d", T.LongType()),
        T.StructField("total_gp_30d", T.DoubleType()),
        T.StructField("next_7d_page_views", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("positive_probability", T.DoubleType()),
        T.StructField("prob_decile", T.LongType()),
        T.StructField("ds", T.DateType()),
    ]
)

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("feats", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("abs_coef", T.DoubleType()),
        T.StructField("retrain_date", T.DateType()),
    ]
)

MODEL_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("trained_on", T.DateType()),
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("train_min", T.DoubleType()),
        T.StructField("train_max", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]
)
