"""Streaming jobs that learn centers, widths or weights. State size depends only on the number of units.

Rows with a null, wrong-length or non-finite vector are skipped, as are rows without a finite label where one is needed.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bellfield.errors import EmptyInputError
from bellfield.functions.columns import has_usable_vector
from bellfield.jobs.incremental import IncrementalRefit
from bellfield.operators.clusters import spread
from bellfield.operators.samples import Samples
from bellfield.operators.seeding import (
    greedy_kmeans_plus_plus,
    run_weighted_kmeans,
    weighted_candidates,
)
from bellfield.operators.units import check_width_factor, impute_degenerate_radii
from bellfield.sources.keyed_table import KeyedTable
from bellfield.sources.storage import Journal
from bellfield.sources.tables import table_from_columns
from bellfield.streaming.running import StreamJob


def unit_widths(
    vectors: DataFrame, centers: np.ndarray, width_factor: float, table: KeyedTable
) -> StreamJob:
    """Publish the count, mean squared distance and sigma of each non-empty fixed center after every micro-batch.

    Sigma is null while all radii are degenerate, since later rows may still give the units a non-zero width.
    """
    check_width_factor(width_factor)

    def publish_widths(stats_df: DataFrame, batch_id: int) -> None:
        unit_stats = stats_df.toArrow().sort_by("unit_id")
        columns = {
            name: unit_stats[name].to_numpy()
            for name in ("unit_id", "n_points", "mean_sq_dist")
        }
        radii, is_degenerate = impute_degenerate_radii(
            centers[columns["unit_id"]], columns["mean_sq_dist"]
        )
        sigma = [None] * len(radii) if is_degenerate.all() else width_factor * radii
        schema = "unit_id int, n_points bigint, mean_sq_dist double, sigma double"
        table.replace(
            table_from_columns(vectors.sparkSession, schema, **columns, sigma=sigma),
            batch_id,
        )

    valid_df = vectors.filter(has_usable_vector(vectors, "features", centers.shape[1]))
    return StreamJob(
        spread(valid_df, centers), publish_widths, "complete", state="small"
    )


def refit_weights(labeled_df: DataFrame, refit: IncrementalRefit) -> StreamJob:
    """Refit incrementally on each micro-batch of labeled vectors, saving a model fitted to all rows seen so far."""
    return StreamJob(
        labeled_df, lambda batch_df, batch_id: refit.apply(batch_id, batch_df)
    )


class OnlineCenters:
    """Streaming k-means with up to ``n_centers`` centers, each the exact mean of all rows assigned to it.

    Each batch is reduced to micro-clusters, which are merged into the centers without being split. Center ids
    are stable unless reseeding lowers the cost, for example when rows arrive from a new region. The centers are
    saved under ``path`` after each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_centers: int,
        dimension: int,
        seed: int = 0,
    ) -> None:
        self._spark = spark
        self._journal = Journal(spark, path)
        self._n_centers = n_centers
        self._dimension = dimension
        self._seed = seed

    def learn_from(self, vectors: DataFrame) -> StreamJob:
        """Return a job that updates the centers from a stream with a ``features`` column."""
        return StreamJob(vectors, self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the centers with one micro-batch, skipping it if it has already been applied."""
        last_batch_id, centers, counts = self._current()
        if batch_id <= last_batch_id:
            return
        valid_df = batch_df.filter(
            has_usable_vector(batch_df, "features", self._dimension)
        )
        try:
            [micro_clusters] = weighted_candidates(
                Samples(valid_df, dimension=self._dimension),
                [(self._n_centers, self._seed)],
            )
        except EmptyInputError:
            return
        points = np.vstack([centers, micro_clusters.means])
        weights = np.concatenate([counts, micro_clusters.counts])
        inits = [centers] if len(centers) else []
        inits.append(
            greedy_kmeans_plus_plus(
                points, weights, self._n_centers, self._seed + batch_id
            )
        )
        best = min(
            (run_weighted_kmeans(points, weights, init) for init in inits),
            key=lambda clusters: clusters.cost,
        )
        non_empty = best.counts > 0
        self._journal.record(
            batch_id,
            {
                "centers": best.means[non_empty].tolist(),
                "counts": best.counts[non_empty].tolist(),
            },
        )

    def table(self) -> DataFrame:
        """Return the current centers as ``unit_id``, ``center`` and ``n_absorbed``."""
        _, centers, counts = self._current()
        schema = "unit_id int, center array<double>, n_absorbed bigint"
        return table_from_columns(
            self._spark,
            schema,
            unit_id=range(len(centers)),
            center=centers,
            n_absorbed=counts,
        )

    def _current(self) -> tuple[int, np.ndarray, np.ndarray]:
        last_batch_id, state = self._journal.latest()
        centers, counts = (state["centers"], state["counts"]) if state else ([], [])
        return (
            last_batch_id,
            np.reshape(centers, (-1, self._dimension)),
            np.array(counts, np.int64),
        )
