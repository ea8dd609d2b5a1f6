"""Business settings shared across jobs. Functions use them as overridable defaults."""

from dataclasses import dataclass
from datetime import datetime, timedelta

SEED = 42

# Model features, in the order used by every feature vector and coefficient list.
FEATURES = (
    "amount",
    "log_amount",
    "hour",
    "spend_prior",
    "count_prior",
    "txns_prior_lifetime",
)
VELOCITY_WINDOW = timedelta(hours=24)

# Features whose drift can trigger retraining. The lifetime count is excluded because it grows by design.
CORE_FEATURES = tuple(name for name in FEATURES if name != "txns_prior_lifetime")

# Chronological split: the earliest TRAIN_SHARE of labelled rows is the training set. With early stopping,
# the earliest FIT_SHARE of that set is used for fitting and the remainder for validation.
TRAIN_SHARE = 0.8
FIT_SHARE = 0.85

# Payments with a fraud probability at or above this threshold go to manual review.
REVIEW_THRESHOLD = 0.42

# Labels are read as of LABELS_AS_OF, and are considered mature only for payments at least MATURITY_LAG old.
LABELS_AS_OF = datetime(2026, 5, 1)
MATURITY_LAG = timedelta(days=28)

# Streaming jobs quarantine payments that arrive more than this long after their event time.
MAX_LATENESS = timedelta(hours=48)

# Input drift: payments before this time form the baseline; the thresholds classify the population stability index.
DRIFT_BASELINE_END = datetime(2026, 2, 1)
PSI_MODERATE = 0.1
PSI_MAJOR = 0.25

# A model is considered degraded when its PR-AUC falls below this fraction of its value at release.
PR_AUC_FLOOR = 0.8


@dataclass(frozen=True)
class Costs:
    """Business cost of a false negative (`missed_fraud`) and a false positive (`false_block`)."""

    missed_fraud: float = 500.0
    false_block: float = 5.0


COSTS = Costs()
