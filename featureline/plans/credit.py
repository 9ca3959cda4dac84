"""Entity, feature, view and model definitions for the credit scoring system."""

from datetime import datetime

from featureline.operators.measures import count_of, count_where, mean_of, sum_of
from featureline.operators.views import FeatureView

APPLICANT = "sk_id_curr"
EVENT_TIME = "event_timestamp"
LABEL = "target"

MODEL_NAME = "credit_default"
PRODUCTION = "prod"

# Default as-of timestamp of the raw exports; jobs can override it.
EXPORT_TIME = datetime(2018, 1, 1)

APPLICATION_FEATURES = {
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "days_birth": "bigint",
    "days_employed": "bigint",
}

BUREAU_FEATURES = {
    "bureau_credit_count": count_of("sk_id_bureau"),
    "bureau_credit_active_count": count_where("credit_active = 'Active'"),
    "bureau_credit_days_enddate_mean": mean_of("days_credit_enddate"),
    "bureau_amt_credit_sum": sum_of("amt_credit_sum"),
    "bureau_amt_credit_sum_overdue": sum_of("amt_credit_sum_overdue"),
}

# Ordered input features for newly trained models, as plain names and as `view:feature` references.
FEATURES = (*APPLICATION_FEATURES, *BUREAU_FEATURES)
QUALIFIED_FEATURES = (
    *(f"application:{name}" for name in APPLICATION_FEATURES),
    *(f"bureau:{name}" for name in BUREAU_FEATURES),
)

# Requests and log messages use uppercase field names for the application features.
JSON_FIELD_NAMES = {
    name: name.upper() if name in APPLICATION_FEATURES else name for name in FEATURES
}

APPLICATION_VIEW = FeatureView(
    "application",
    {APPLICANT: "bigint"},
    EVENT_TIME,
    {
        "amt_income_total": "float",
        "amt_credit": "float",
        "amt_annuity": "float",
        "days_birth": "bigint",
        "days_employed": "bigint",
    },
)

BUREAU_VIEW = FeatureView(
    "bureau",
    {APPLICANT: "bigint"},
    EVENT_TIME,
    {
        "bureau_credit_count": "bigint",
        "bureau_credit_active_count": "bigint",
        "bureau_credit_days_enddate_mean": "float",
        "bureau_amt_credit_sum": "float",
        "bureau_amt_credit_sum_overdue": "float",
    },
)

# Timestamped source of the application features, at full precision. `update_id` breaks timestamp ties.
UPDATES_VIEW = FeatureView(
    "application_updates",
    {APPLICANT: "bigint"},
    EVENT_TIME,
    APPLICATION_FEATURES,
    tiebreak={"update_id": "bigint"},
)
