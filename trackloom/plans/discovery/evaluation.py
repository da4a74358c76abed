"""Train/test splitting and results for evaluating models on held-out data."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.sources.catalog import Catalog
from trackloom.sources.store import CatalogStore

logger = logging.getLogger(__name__)


def split_by_date(catalog: Catalog, first_test_day: str) -> tuple[Catalog, Catalog]:
    """Split ratings into (train, test) catalogs. The test set starts on the ISO date `first_test_day`."""
    is_train = F.col("rating_date") < F.lit(first_test_day).cast("date")
    return (
        catalog.replacing(ratings=catalog.ratings.filter(is_train)),
        catalog.replacing(ratings=catalog.ratings.filter(~is_train)),
    )


class EvaluationResult(NamedTuple):
    """Model output (`rows`) and a single row of evaluation metrics (`quality`)."""

    rows: DataFrame
    quality: DataFrame

    def publish(self, store: CatalogStore, name: str) -> DataFrame:
        """Publish the `name` and `<name>_quality` tables, log the metrics and return the output."""
        store.commit(replace={name: self.rows, f"{name}_quality": self.quality})
        logger.info(
            "%s in %s: %s", name, store.root, store.table(f"{name}_quality").first()
        )
        return store.table(name)
