"""A fitted reply model. Its trees are only valid with the category codes used during training."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from coldtrail.errors import NotFoundError
from coldtrail.ml.features import encode
from coldtrail.ml.trees import with_score
from coldtrail.storage.location import Location
from coldtrail.storage.versions import add_version, current_version
from coldtrail.storage.warehouse import Warehouse

_FOLDER = "reply_model"


@dataclass(frozen=True)
class ReplyModel:
    """Gradient-boosted trees and their category codes, saved and versioned together."""

    trees: GBTClassificationModel
    codes: DataFrame

    def score(self, leads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Score leads that have the training table's features. Return ``slug``, the ``keep`` columns and ``score``."""
        return with_score(self.trees, encode(leads, self.codes, keep)).select(
            "slug", *keep, "score"
        )

    def save(self, warehouse: Warehouse) -> None:
        """Save this model as the current version in the warehouse."""

        def write_artifacts(folder: Location) -> None:
            self.trees.save((folder / "trees").path)
            self.codes.write.parquet((folder / "codes").path)

        add_version(warehouse.root / _FOLDER, write_artifacts, details={})

    @classmethod
    def load(cls, warehouse: Warehouse) -> Self:
        """Load the most recently saved model."""
        version = current_version(warehouse.root / _FOLDER)
        if version is None:
            raise NotFoundError(f"no model has been trained in {warehouse.root.path}")
        trees = GBTClassificationModel.load((version.folder / "trees").path)
        return cls(trees, warehouse.spark.read.parquet((version.folder / "codes").path))
