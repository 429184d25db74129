"""The training set and its repeatable splits, shared by the retrain job and the training queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from propensio.operators import prepare as prep
from propensio.operators import sampling as smp
from propensio.plans.defaults import SAMPLE_SALT, SPLIT_SALT, TRAIN_SHARE
from propensio.spec import DEFAULT_SPEC, FeatureSpec


def build_training_set(
    features: DataFrame,
    run_date: prep.DateLike,
    fraction: float = 1.0,
    spec: FeatureSpec = DEFAULT_SPEC,
    contacted_only: bool = False,
    random_sample: bool = False,
    seed: int | None = None,
) -> DataFrame:
    """Cleaned, labelled training rows for ``run_date``.

    Window, sample (hashed on user and day unless ``random_sample``), optional contacted filter on the
    stored send count, projection, fills, outcome range judged after the fill, funnel ratios, 0/1 label.
    The window filter is on the bare ``ds`` column and comes first, so it prunes the scan.
    """
    rows = prep.scan_training_window(features, run_date)
    if fraction < 1.0:
        if random_sample:
            rows = smp.sample_rows(rows, fraction, seed=seed)
        else:
            rows = smp.sample_rows(rows, fraction, keys=["user_uuid", "ds"], salt=SAMPLE_SALT)
    if contacted_only:
        rows = prep.filter_contacted(rows, spec.contact_column)
    cleaned = prep.clean_rows(rows, spec)
    lo, hi = spec.label_range
    ranged = prep.filter_label_range(cleaned, spec.label, lo, hi)
    return prep.binarize_label(prep.add_funnel_ratios(ranged, spec), spec.label)


def hashed_split(training: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split`` by a hash of (user, day) with its own salt, independent of the sample."""
    return smp.split_train_test(training, (share, 1.0 - share), keys=["user_uuid", "ds"], salt=SPLIT_SALT)


def user_split(training: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split`` by a hash of the user alone: every row of a user falls on one side."""
    return smp.split_train_test(training, (share, 1.0 - share), keys=["user_uuid"], salt=SPLIT_SALT)
