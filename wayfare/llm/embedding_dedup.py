"""Near-duplicates among embedding vectors, by quantised tile products.

Vectors are scaled to length one and rounded to 8 bits with a scale of their
own.  What rounding takes away from a vector is known exactly, and bounds how
far a product of two rounded vectors can be from their cosine.  Vectors are
dealt into tiles; the product of two tiles of small whole numbers rules out
nearly all pairs, and only pairs that may still reach the threshold are
computed again in double precision.

Equal vectors are one entry with a weight.  A tile pair reports one row for
each linked vector, never the pairs themselves.  Tiles are gathered around
reference vectors, and a pair of tiles whose vectors are provably too far
apart is not computed at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.components import connected_components
from wayfare.llm.ngram_join import spanning_labels
from wayfare.session import materialize

#: Vectors of one tile, on average.
TILE = 4096
#: Vectors around which tiles are gathered at most.
REFERENCES = 64


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of length one as whole numbers from -127 to 127, their scales, and
    the length of what rounding takes away from each row."""
    scale = np.abs(units).max(axis=1, initial=1e-300) / 127
    whole = np.rint(units / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(units - whole * scale[:, None], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all rows of ``a`` and ``b`` (of length one) with a cosine of at least ``threshold``.

    With rounding errors e and f, rows x = p + e and y = q + f have
    x.y = p.q + x.f + e.q, so p.q is off by at most |f| + |e| (1 + |f|).
    """
    (p, s, e), (q, t, f) = quantise(a), quantise(b)
    found = []
    # Products of small whole numbers are exact in single precision up to 2^24, or a thousand dimensions.
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    q = q.astype(kind).T
    for start in range(0, len(a), 512):
        rows = slice(start, start + 512)
        near = (p[rows].astype(kind) @ q) * s[rows, None].astype(kind)
        # |e| (1 + |f|) + |f|, the rounding of the scales and of the double product.
        least = (threshold - 1e-5 - e[rows, None].max(initial=0) * (1 + f) - f) / t
        x, y = np.nonzero(near >= least.astype(kind))
        for part in range(0, len(x), 1 << 18):
            i, j = x[part : part + (1 << 18)] + start, y[part : part + (1 << 18)]
            exact = np.einsum("nd,nd->n", a[i], b[j]) >= threshold
            found.append((i[exact], j[exact]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length one."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _entries(embeddings: DataFrame) -> DataFrame:
    """Distinct usable vectors with their first id and number of copies."""
    usable = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    return (
        embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
        .filter(usable)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("entry"), F.count("*").alias("weight"))
    )


def _tiles(entries: DataFrame) -> DataFrame:
    """Give each entry a tile of vectors near the same reference, and say how far from it they lie."""
    counts = entries.groupBy(F.size("embedding").alias("dims")).agg(F.count("*").alias("n"), F.max("entry").alias("m"))
    references = {}
    for row in counts.orderBy(F.desc("n")).limit(REFERENCES).collect():
        wanted = min(REFERENCES, 1 + row["n"] // (4 * TILE))
        drawn = entries.filter(F.size("embedding") == row["dims"]).select("embedding").orderBy(F.xxhash64("entry")).limit(wanted)
        references[row["dims"]] = _units(drawn.toPandas()["embedding"])

    def place(batches):
        for rows in batches:
            rows["cell"], rows["angle"] = 0, np.pi
            dims = rows["embedding"].map(len)
            for size, held in references.items():
                own = np.flatnonzero(dims == size)
                if len(own):
                    near = np.clip(_units(rows["embedding"].iloc[own]) @ held.T, -1, 1)
                    rows.iloc[own, rows.columns.get_loc("cell")] = near.argmax(axis=1)
                    rows.iloc[own, rows.columns.get_loc("angle")] = np.arccos(near.max(axis=1))
            yield rows.assign(dims=dims)[["entry", "weight", "embedding", "dims", "cell", "angle"]]

    schema = "entry bigint, weight bigint, embedding array<double>, dims int, cell int, angle double"
    placed = materialize(entries.select("entry", "weight", "embedding").mapInPandas(place, schema), "placed-vectors")
    sizes = placed.groupBy("dims", "cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    tile = F.pmod(F.xxhash64("entry"), F.col("parts")).cast("int")
    placed = materialize(placed.join(F.broadcast(sizes), ["dims", "cell"]).withColumn("part", tile).drop("parts"), "tiled-vectors")
    return placed, references


def _tile_pairs(placed: DataFrame, references: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """Pairs of tiles that may hold a link: ``dims, cell, part, cell2, part2``, each pair once.

    Two vectors are at least as far apart as their references are, less their
    own angles to them.
    """
    tiles = placed.groupBy("dims", "cell", "part").agg(F.max("angle").alias("reach"))
    apart = [
        (int(dims), int(i), int(j), float(np.arccos(np.clip(held[i] @ held[j], -1, 1))))
        for dims, held in references.items()
        for i in range(len(held))
        for j in range(len(held))
    ]
    # Vectors of a length without references lie in one cell.
    apart = placed.sparkSession.createDataFrame(apart, "dims int, cell int, cell2 int, apart double")
    other = tiles.select("dims", F.col("cell").alias("cell2"), F.col("part").alias("part2"), F.col("reach").alias("reach2"))
    known = tiles.join(F.broadcast(apart), ["dims", "cell"], "left").withColumn("cell2", F.coalesce("cell2", "cell"))
    limit = float(np.arccos(threshold)) + 1e-6
    return (
        known.join(other, ["dims", "cell2"])
        .filter(F.struct("cell", "part") <= F.struct(F.col("cell2").alias("cell"), F.col("part2").alias("part")))
        .filter(F.coalesce("apart", F.lit(0.0)) - F.col("reach") - F.col("reach2") <= limit)
        .select("dims", "cell", "part", "cell2", "part2")
    )


def _links(placed: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Rows ``(entry, to, n_links)``: a linked vector, the smallest one it is
    connected with in this pair of tiles, and its links there, copies counted."""
    lower = placed.join(pairs, ["dims", "cell", "part"]).withColumn("side", F.lit(0))
    same = (F.col("cell") == F.col("cell2")) & (F.col("part") == F.col("part2"))
    second = pairs.filter(~same).select("dims", F.col("cell2").alias("cell"), F.col("part2").alias("part"), F.col("cell").alias("cell1"), F.col("part").alias("part1"))
    upper = (
        placed.join(second, ["dims", "cell", "part"])
        .select("entry", "weight", "embedding", "dims", F.col("cell1").alias("cell"), F.col("part1").alias("part"), F.col("cell").alias("cell2"), F.col("part").alias("part2"))
        .withColumn("side", F.lit(1))
    )
    keys = ["dims", "cell", "part", "cell2", "part2"]
    columns = [*keys, "entry", "weight", "embedding", "side"]

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("entry", ignore_index=True)
        units, weight = _units(rows["embedding"]), rows["weight"].to_numpy()
        first, second = (np.flatnonzero(rows["side"] == side) for side in (0, 1))
        within = not len(second)
        second = first if within else second
        i, j = linked_pairs(units[first], units[second], threshold)
        i, j = first[i], second[j]
        i, j = i[i != j], j[i != j]
        count = np.bincount(i, weight[j], len(rows))
        if not within:
            count += np.bincount(j, weight[i], len(rows))
        held = count > 0
        ids = rows["entry"].to_numpy()
        return pd.DataFrame({"entry": ids[held], "to": ids[spanning_labels(i, j, len(rows))][held], "n_links": count[held].astype(np.int64)})

    return lower.select(columns).unionByName(upper.select(columns)).groupBy(*keys).applyInPandas(one, "entry bigint, to bigint, n_links bigint")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` (above 0).

    ``embeddings`` needs ``vec_id`` (unique, not null) and ``embedding``; other
    columns are ignored.  Returns one row per vector: ``vec_id``, ``n_links``
    (other vectors linked directly, copies included), ``component_id`` (the
    smallest vector reachable by links) and ``kept`` (whether that is the
    vector itself).  Vectors that are null, empty, zero or hold a null or
    non-finite number link with nothing; nor do vectors of different lengths.
    """
    entries = materialize(_entries(embeddings), "distinct-vectors")
    placed, references = _tiles(entries)
    pairs = materialize(_tile_pairs(placed, references, threshold), "tile-pairs")
    links = materialize(_links(placed, pairs, threshold), "vector-links")
    groups = connected_components(links.select(F.col("entry").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("entry").agg(F.sum("n_links").alias("linked"))
    found = (
        entries.join(groups.select(F.col("node").alias("entry"), "component_id"), "entry", "left")
        .join(counts, "entry", "left")
        .select("embedding", "weight", F.coalesce("component_id", "entry").alias("component_id"), F.coalesce("linked", F.lit(0)).alias("linked"))
    )
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    return rows.join(found, "embedding", "left").select(
        "vec_id",
        F.coalesce(F.col("linked") + F.col("weight") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
