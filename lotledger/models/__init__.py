"""Price, client and account models trained on the ledger tables."""

from lotledger.models.access import access_anomaly_scores
from lotledger.models.clients import (
    breed_recommendations,
    client_return_model,
    client_segments,
)
from lotledger.models.prices import pass_in_model, price_forecast, price_model

__all__ = [
    "access_anomaly_scores",
    "breed_recommendations",
    "client_return_model",
    "client_segments",
    "pass_in_model",
    "price_forecast",
    "price_model",
]
