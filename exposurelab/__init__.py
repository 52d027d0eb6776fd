"""Experiment analytics on Spark.

Turns a raw view/download event log and an application database into the exposure table of an
online experiment (who saw which arm of an item, and did they download it), the guardrail
reports that go with it, and the logistic models that estimate the treatment effect. Every step
is a DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

from exposurelab.config import StudyConfig

__all__ = ["StudyConfig"]
