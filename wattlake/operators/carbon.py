"""Carbon intensity of power, with imports followed back to the plants."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake import schemas as S
from wattlake.operators.borders import net_exchange


def _mixed(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """Imports and consumed intensity of the zones of each timestamp.

    The power that a zone uses is its own output mixed with what it imports, which carries the mix of the zone that
    it comes from.  That is one linear equation for each zone, solved for all zones of a timestamp at once."""
    for batch in batches:
        imports, intensities = [], []
        for generation, emissions, into, out_of, flow in zip(*batch, strict=True):
            imported = np.bincount(np.asarray(into, int), flow, len(generation)) if len(into) else np.zeros(len(generation))
            if len(into):
                system = np.diag(generation + imported)
                np.subtract.at(system, (np.asarray(into, int), np.asarray(out_of, int)), flow)
                mix = np.linalg.solve(system, emissions)
            else:
                mix = emissions / generation
            imports.append(imported)
            intensities.append(mix)
        yield pd.DataFrame({"imports": imports, "intensities": intensities})


def carbon_intensity(generation: DataFrame, flows: DataFrame) -> DataFrame:
    """Per zone-hour with output: tonnes of CO2 per MWh produced and per MWh used.

    `flows` are clean exchanges.  A zone imports the net flow of each border where it is positive, if both zones have
    output at that time.  A task holds one timestamp at a time, which has at most one row for each zone."""
    output = sum((F.col(c) for c in S.FUEL_COLUMNS[1:]), F.col(S.FUEL_COLUMNS[0]))
    emitted = S.GAS_EMISSION_FACTOR * F.col("gas_mw") + S.COAL_EMISSION_FACTOR * F.col("hard_coal_mw")
    zones = (generation.select("timestamp", F.struct("zone", output.alias("generation_mw"), emitted.alias("emitted")).alias("own"))
             .where("own.generation_mw > 0").groupBy("timestamp").agg(F.array_sort(F.collect_list("own")).alias("zones")))
    a_to_b = F.col("physical_mw") > 0
    borders = (net_exchange(flows).where("physical_mw <> 0").groupBy("timestamp").agg(F.collect_list(F.struct(
        F.when(a_to_b, F.col("zone_b")).otherwise(F.col("zone_a")).alias("into"),
        F.when(a_to_b, F.col("zone_a")).otherwise(F.col("zone_b")).alias("out_of"),
        F.abs("physical_mw").alias("mw"))).alias("borders")))
    codes = F.col("zones.zone")
    nothing = F.array().cast("array<struct<into:string,out_of:string,mw:double>>")
    hours = (zones.join(borders, "timestamp", "left")
             .withColumn("borders", F.filter(F.coalesce("borders", nothing), lambda b: (
                 F.array_contains(codes, b["into"]) & F.array_contains(codes, b["out_of"])))))
    solve = F.pandas_udf(_mixed, "imports array<double>, intensities array<double>")

    def places(side: str) -> F.Column:
        return F.transform("borders", lambda b: (F.array_position(codes, b[side]) - 1).cast("int"))

    solved = hours.select("timestamp", "zones", solve(
        F.col("zones.generation_mw"), F.col("zones.emitted"), places("into"), places("out_of"), F.col("borders.mw")).alias("mix"))
    return (solved.select("timestamp", F.explode(F.arrays_zip("zones", "mix.imports", "mix.intensities")).alias("row"))
            .select("timestamp", "row.zones.zone", "row.zones.generation_mw", F.col("row.imports").alias("import_mw"),
                    (F.col("row.zones.emitted") / F.col("row.zones.generation_mw")).alias("produced_t_per_mwh"),
                    F.col("row.intensities").alias("consumed_t_per_mwh")))
