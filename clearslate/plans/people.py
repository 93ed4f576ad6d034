"""People across counties, and a learned view of unclassified dispositions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clearslate.operators.clusters import person_clusters
from clearslate.operators.disposition_model import classify_unknown
from clearslate.sources.court import Court


def cross_county_person_clusters(court: Court) -> DataFrame:
    """Every docket with the smallest docket number of its cluster and the cluster's size."""
    return person_clusters(court.cases, court.policy.rows_per_split)


def unknown_disposition_classifier(court: Court) -> DataFrame:
    """Charges the rules leave Unknown, with a learned Conviction / Non-Conviction guess."""
    return classify_unknown(court.charges)
