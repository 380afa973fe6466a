"""Case surveillance analytics on Apache Spark: from raw notifications to forecasts and alerts."""

from epitide.study import Study

__all__ = ["Study"]
