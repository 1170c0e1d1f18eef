"""Charging-pile asset jobs: cell upserts, province enrichment and bulk cell lookups.

``asset_moves`` holds writes of ``type,area,sku`` lines under a row key, ordered
by ``seq``; ``area_provinces`` maps an area to its province.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline import sinks
from eddyline.functions.timecols import to_ms
from eddyline.operators import cells as cellops
from eddyline.operators import joins, ordered, parse
from eddyline.plans.common import table
from eddyline.session import run_folder
from eddyline.sinks.chunks import ChunkTable

QUALIFIERS = ["type", "area", "sku"]
FAMILY = ""


def asset_writes(spark: SparkSession, folder: str, quarantine_to: str | None = None) -> DataFrame:
    """Accepted asset lines parsed into type, area and sku (kept exactly as written)."""
    moves = table(spark, folder, "asset_moves").select("seq", "row_key", "line")
    accepted, rejected = parse.quarantine(parse.parse_asset(moves))
    if quarantine_to:
        sinks.write_quarantine(rejected, quarantine_to)
    return accepted.select("seq", "row_key", *QUALIFIERS)


def asset_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The visible cell table after all writes."""
    writes = cellops.cells_from_columns(asset_writes(spark, folder), "row_key", FAMILY, QUALIFIERS, "seq")
    return cellops.merge_cells(writes)


def cell_table(spark: SparkSession, path: str) -> ChunkTable:
    """The lasting table of cells at ``path``, one chunk for each qualifier."""
    return ChunkTable(spark, path, "row_key string, family string, qualifier string, value string, seq bigint", "qualifier")


def asset_cell_upsert_job(spark: SparkSession, folder: str, cells_at: str | None = None) -> DataFrame:
    """Upsert the asset writes into a cell table (rejected lines quarantined); returns the cells.

    Runs that name the same table in ``cells_at`` build on one another; without it a new
    one starts.  A run that dies leaves the cells as they were.
    """
    out = run_folder(spark, "asset_cell_upsert")
    writes = cellops.cells_from_columns(asset_writes(spark, folder, f"{out}/quarantine"), "row_key", FAMILY, QUALIFIERS, "seq")
    cells = cell_table(spark, cells_at or f"{out}/cells")
    cells.replace(cellops.merge_cells(writes, cells.read()))
    return cells.read()


def merge_day(spark: SparkSession, moves: DataFrame, day_start: int, out: str) -> DataFrame:
    """Merge one day's asset lines into the cell table in ``out``; returns the reports of all days so far.

    The report is committed before the cells, and both replace what the day had: a run
    that was interrupted can be repeated, and repeating a finished one changes nothing.
    """
    accepted, rejected = parse.quarantine(parse.parse_asset(moves))
    day = F.lit(day_start).cast("bigint").alias("day_start")
    ChunkTable(spark, f"{out}/quarantine", "day_start bigint, seq bigint, row_key string, line string, reject_reason string", "day_start").replace(
        rejected.select(day, "seq", "row_key", "line", "reject_reason"))
    cells = cell_table(spark, f"{out}/cells")
    reports = ChunkTable(spark, f"{out}/reports", "day_start bigint, qualifier string, inserted bigint, changed bigint, unchanged bigint, stored bigint", "day_start")
    current = cells.read()
    written = cellops.merge_cells(cellops.cells_from_columns(accepted, "row_key", FAMILY, QUALIFIERS, "seq"))
    old = current.withColumnsRenamed({"value": "old_value", "seq": "old_seq"})
    met = written.join(old, cellops.CELL_KEY, "left")
    new = F.col("old_seq").isNull()
    changed = ~new & (F.col("seq") > F.col("old_seq")) & ~F.col("value").eqNullSafe(F.col("old_value"))
    counts = met.groupBy("qualifier").agg(F.count_if(new).alias("inserted"), F.count_if(changed).alias("changed"), F.count_if(~new & ~changed).alias("unchanged"))
    held = current.groupBy("qualifier").agg(F.count(F.lit(1)).alias("held"))
    report = counts.join(held, "qualifier", "left").select(
        day, "qualifier", "inserted", "changed", "unchanged", (F.coalesce("held", F.lit(0)) + F.col("inserted")).alias("stored"))
    reports.replace(report)
    cells.replace(cellops.merge_cells(written, current))
    return reports.read()


def asset_cell_daily_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge asset lines day by day into one cell table; for each day, how many cells were added, changed or left alone."""
    out = run_folder(spark, "asset_cell_daily_merge")
    moves = table(spark, folder, "asset_moves")
    day = F.floor(F.unix_millis("written_ts") / 86_400_000) * 86_400_000
    accepted, _ = parse.quarantine(parse.parse_asset(moves))
    for (start,) in accepted.select(day.alias("day")).distinct().orderBy("day").collect():
        reports = merge_day(spark, moves.where(day == start).select("seq", "row_key", "line"), start, out)
    return reports


def asset_province_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted asset write with the province of its area (empty text when unknown)."""
    provinces = table(spark, folder, "area_provinces")
    writes = asset_writes(spark, folder)
    return joins.lookup(writes, provinces, "area", "province", "province", default="").select(
        "seq", "row_key", "type", "area", "sku", "province"
    )


def asset_stay_job(spark: SparkSession, folder: str, rows_per_chunk: int = 500_000) -> DataFrame:
    """Each asset's way in paired with its next way out: where it stayed and for how long.

    A stay whose next line is another way in, or that has none, has no known end.  The
    next line is found within chunks of write order, and over a chunk's end from a small
    table of first lines, so an asset with very many lines spreads over many tasks.
    """
    moves = table(spark, folder, "asset_moves")
    accepted, _ = parse.quarantine(parse.parse_asset(moves))
    lines = accepted.where(F.col("type").isin("in", "out")).withColumn("ms", to_ms("written_ts"))
    lines = lines.withColumn("chunk", ordered.range_chunk(moves, "seq", rows_per_chunk)).withColumn("line", F.struct("type", "ms"))
    first = lines.groupBy("row_key", "chunk").agg(F.min_by("line", "seq").alias("line"))
    later = first.select("row_key", "chunk", F.lead("line").over(Window.partitionBy("row_key").orderBy("chunk")).alias("later"))
    near = F.lead("line").over(Window.partitionBy("row_key", "chunk").orderBy("seq"))
    met = lines.withColumn("near", near).join(later, ["row_key", "chunk"]).where(F.col("type") == "in")
    following = F.coalesce("near", "later")
    stays = met.withColumn("out_ms", F.when(following["type"] == "out", following["ms"]))
    placed = joins.lookup(stays, table(spark, folder, "area_provinces"), "area", "province", "province", default="")
    return placed.select(
        F.col("seq").alias("in_seq"), "row_key", "area", "province", F.col("ms").alias("in_ms"), "out_ms",
        (F.col("out_ms") - F.col("ms")).alias("stay_ms"),
    )


def cell_bulk_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell request answered with the current cell value (null when never written)."""
    requests = table(spark, folder, "cell_requests")
    answered = joins.bulk_lookup(requests, asset_cells(spark, folder), ["row_key", "family", "qualifier"], "value", "value")
    return answered.select("req_id", "value")


def asset_province_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys per province and current type, from each row key's latest type and area cells."""
    current = cellops.current_values(asset_cells(spark, folder), FAMILY, ["type", "area"])
    provinces = table(spark, folder, "area_provinces")
    enriched = joins.lookup(current, provinces, "area", "province", "province", default="")
    return enriched.groupBy("province", "type").agg(F.count(F.lit(1)).alias("row_keys"))
