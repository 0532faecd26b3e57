"""Tiled computation of the correlation matrix of companies' daily price moves.

A self-join on date would produce one row per company pair per day. Instead, companies are hashed into
blocks, and each pair of blocks (a tile) goes to one task that correlates their time series in memory.
Company pairs are only materialized as cells of the final matrix.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.operators.bars import BAR_KEY, compute_percent_moves
from tickpress.session import materialize

# A tile holds two blocks. At this block size, ten years of daily moves take 8 MB per tile as a matrix.
COMPANIES_PER_BLOCK = 200
# Four blocks produce ten tiles, so even a small matrix is computed in parallel.
_MIN_BLOCKS = 4
_CORRELATION_SCHEMA = (
    "company_a string, company_b string, day_count bigint, correlation double"
)


def compute_move_correlations(
    spreads: DataFrame, min_days: int = 5, block_size: int = COMPANIES_PER_BLOCK
) -> DataFrame:
    """Correlate the percentage moves of each company pair sharing at least `min_days` days with valid prices.

    The correlation is null if either series is constant on those days. Output size is quadratic in the
    number of companies, so filter the input to the companies of interest rather than the whole market.
    """

    def correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
        move_matrix = tile.pivot(
            index="trade_date", columns="company", values="move_pct"
        )
        has_move = move_matrix.notna().to_numpy(float)
        shared_days = (has_move.T @ has_move).astype("int64")
        pair_mask = np.triu(shared_days >= min_days, k=1)
        if tile["low_block"].iloc[0] != tile["high_block"].iloc[0]:
            # Skip pairs within the same block; that block's diagonal tile computes them.
            block_ids = (
                tile.groupby("company")["block"].first()[move_matrix.columns].to_numpy()
            )
            pair_mask &= block_ids[:, None] != block_ids
        a, b = np.nonzero(pair_mask)
        pair_stats = {
            "day_count": shared_days[a, b],
            "correlation": move_matrix.corr().to_numpy()[a, b].clip(-1, 1),
        }
        return pd.DataFrame(
            {
                "company_a": move_matrix.columns[a],
                "company_b": move_matrix.columns[b],
                **pair_stats,
            }
        )

    moves = materialize(
        compute_percent_moves(spreads)
        .where(F.isnotnull("company"))
        .select(*BAR_KEY, "move_pct")
    )
    num_blocks = max(
        _MIN_BLOCKS, math.ceil(moves.select("company").distinct().count() / block_size)
    )
    return (
        moves.withColumn("block", F.pmod(F.hash("company"), F.lit(num_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .groupBy("low_block", "high_block")
        .applyInPandas(correlate_tile, _CORRELATION_SCHEMA)
    )
