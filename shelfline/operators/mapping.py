"""Lookup tables and the genre and format harmonization joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.genres import LEVELS, category_id, last_non_null, nth, split_stripped
from shelfline.functions.text import match_key


def latest_per_key(lookup: DataFrame, key: str, value: str, order: str = "line_no") -> DataFrame:
    """One value per key: that of the key's latest line.  Keys and values are
    kept exactly as stored (no trimming, case-sensitive)."""
    return lookup.groupBy(key).agg(F.max_by(value, order).alias(value))


def map_formats(catalog: DataFrame, formats: DataFrame) -> DataFrame:
    """Exact lookup of Cover_Type; a hit takes the mapped value and its key,
    a miss keeps the cover and leaves Cover_Type_Std NULL.  Rows that have a
    Cover_Type_Std were mapped before and stay as they are.

    ``formats`` has columns (key, value), one row per key."""
    lk = formats.select(F.col("key").alias("_fkey"), F.col("value").alias("_fval"),
                        match_key(F.col("value")).alias("_fstd"))
    done = F.col("Cover_Type_Std") if "Cover_Type_Std" in catalog.columns else F.lit(None).cast("string")
    joined = catalog.join(lk, catalog["Cover_Type"] == lk["_fkey"], "left")
    hit = F.col("_fkey").isNotNull() & done.isNull()
    return joined.withColumns({
        "Cover_Type": F.when(hit, F.col("_fval")).otherwise(F.col("Cover_Type")),
        "Cover_Type_Std": F.when(hit, F.col("_fstd")).otherwise(done),
    }).drop("_fkey", "_fval", "_fstd")


def map_genre_levels(rows: DataFrame, genres: DataFrame, prefix: str = "m_") -> DataFrame:
    """Look up each of the six genre levels independently; a hit is replaced by
    the mapped path as given, a miss or NULL is kept.  Adds ``m_Genre1`` ..."""
    lk = genres.select("key", "value")
    out = rows
    for g in LEVELS:
        side = lk.select(F.col("key").alias(f"_k_{g}"), F.col("value").alias(f"_v_{g}"))
        out = out.join(side, out[g] == side[f"_k_{g}"], "left")
        out = out.withColumn(f"{prefix}{g}", F.coalesce(F.col(f"_v_{g}"), F.col(g))).drop(f"_k_{g}", f"_v_{g}")
    return out


def reroot_genres(rows: DataFrame, root: str = "Könyv", wrapper: str = "Carte", prefix: str = "m_") -> DataFrame:
    """Re-root mapped store C/L genres under the shared taxonomy.

    Rows already rooted at ``root`` keep their genres.  Otherwise the pick is
    the mapped second level when the mapped first level is the generic
    ``wrapper``, else the mapped first level.  A pick becomes ``root`` plus up
    to five of its path parts; without a pick the mapped levels stay.  First
    and last genre and a root-first category ID are then recomputed."""
    m = [F.col(f"{prefix}{g}") for g in LEVELS]
    pick = F.when(m[0] == wrapper, m[1]).otherwise(m[0])
    parts = split_stripped(pick, ">")
    new_levels = {g: (F.lit(root) if i == 0 else nth(parts, i - 1)) for i, g in enumerate(LEVELS)}
    rooted = F.coalesce(F.col("Genre1") == root, F.lit(False))
    df = rows.withColumn("_pick", pick)
    levels: dict[str, Column] = {}
    for i, g in enumerate(LEVELS):
        levels[f"_h_{g}"] = (
            F.when(rooted, F.col(g)).when(F.col("_pick").isNotNull(), new_levels[g]).otherwise(m[i])
        )
    df = df.withColumns(levels)
    h = [F.col(f"_h_{g}") for g in LEVELS]
    df = df.withColumns({
        "_h_First_Genre": F.when(rooted, F.col("First_Genre")).otherwise(h[1]),
        "_h_Last_Genre": F.when(rooted, F.col("Last_Genre")).otherwise(last_non_null(h)),
        "_h_Category_ID": F.when(rooted, F.col("Category_ID")).otherwise(category_id(h, leaf_first=False)),
    })
    renamed = {f"_h_{c}": c for c in [*LEVELS, "First_Genre", "Last_Genre", "Category_ID"]}
    keep = [c for c in rows.columns if c not in renamed.values() and not c.startswith(prefix)]
    return df.select(*keep, *[F.col(k).alias(v) for k, v in renamed.items()])


def harmonize_genres(catalog: DataFrame, genres: DataFrame, stores: tuple[str, ...] = ("C", "L")) -> DataFrame:
    """Map and re-root the genres of the given stores; other rows pass through.
    Column order is kept."""
    cols = catalog.columns
    targeted = catalog.where(F.col("store").isin(list(stores)))
    others = catalog.where(~F.col("store").isin(list(stores)) | F.col("store").isNull())
    mapped = reroot_genres(map_genre_levels(targeted, genres))
    return others.select(*cols).unionByName(mapped.select(*cols))
