"""The outcome of a model job: its prediction table plus what it reports."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("learnlytics.ml")


@dataclass
class ModelRun:
    """Predictions (a distributed table) and the small facts a job reports.

    ``metrics`` holds scores such as R2, RMSE or accuracy; ``params`` the chosen
    hyper-parameters; ``extra`` anything else worth reporting (tree rules,
    category maps, per-k statistics). ``model`` is the fitted Spark model.
    """

    predictions: DataFrame
    metrics: dict[str, Any] = field(default_factory=dict)
    params: dict[str, Any] = field(default_factory=dict)
    coefficients: list[float] | None = None
    intercept: float | None = None
    extra: dict[str, Any] = field(default_factory=dict)
    model: Any = None
    saved_to: str | None = None

    def summary(self) -> dict[str, Any]:
        return {
            "metrics": self.metrics,
            "params": self.params,
            "coefficients": self.coefficients,
            "intercept": self.intercept,
            "extra": self.extra,
            "saved_to": self.saved_to,
        }

    def log_summary(self, name: str) -> None:
        log.info("%s: %s", name, json.dumps(self.summary(), default=str))
