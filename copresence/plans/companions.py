"""Phones that move together, found by signatures of where they were in each hour.

A person's trace is the set of stations and clock hours in which they were seen.  Two
people are companions if at least half of their joint trace is shared, at two stations
or more.

Comparing everyone with everyone is out of the question, and a busy station gives far
too many people a place in common.  So traces get signatures: the smallest hash of all
places under each of many hash functions, which two traces share as often as they share
places.  Only people who agree in a whole band of these are compared, exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copresence.operators.joins import materialise
from copresence.schema import PERSON, STATION

HOUR_SECONDS = 3600

#: Two traces that share half of their places agree in one of the bands with a chance
#: of 95%; with a fiftieth in common, the chance is below one in 100,000.
BANDS = 48
BAND_HASHES = 4


def traces(log: DataFrame) -> DataFrame:
    """``person_id`` and the set of their ``places``: hour since 1970 and station; nulls are left out."""
    known = log.select(PERSON, STATION, F.floor(F.col("ts") / HOUR_SECONDS).alias("hour")).dropna()
    return known.groupBy(PERSON).agg(F.collect_set(F.concat_ws(":", "hour", STATION)).alias("places"))


def stations(places: str) -> Column:
    """The different stations of an array of places."""
    return F.array_distinct(F.transform(places, lambda p: F.split(p, ":", 2)[1]))


def band_keys(places: str) -> Column:
    """One number for each band of a trace's signature."""
    factors = np.random.default_rng(1).integers(0, 1 << 63, BANDS * BAND_HASHES, np.uint64) | np.uint64(1)

    @F.pandas_udf("array<bigint>")
    def keys(hashes: pd.Series) -> pd.Series:
        flat = np.concatenate(hashes.to_list()).view(np.uint64)
        starts = np.cumsum([0, *map(len, hashes)])[:-1]
        bands = np.zeros((len(hashes), BANDS), np.uint64)
        for i, factor in enumerate(factors):
            bands[:, i // BAND_HASHES] += np.minimum.reduceat(flat * factor, starts) * factors[i % BAND_HASHES]
        return pd.Series(list(bands.view(np.int64)))

    return keys(F.transform(places, lambda p: F.xxhash64(p)))


def signed_traces(log: DataFrame) -> DataFrame:
    """:func:`traces` with their ``bands``, without those of a single station.

    A signature is made where all of a trace lies, so the log's places are shuffled
    once and signatures are not.
    """
    return traces(log).filter(F.size(stations("places")) > 1).withColumn("bands", band_keys("places"))


def likely_companions(signed: DataFrame) -> DataFrame:
    """Pairs ``person_a`` < ``person_b`` of :func:`signed_traces` who agree in a band."""
    keys = signed.select(PERSON, F.size("places").alias("n"), F.explode("bands").alias("band"))
    a, b = (keys.select("band", F.col(PERSON).alias(f"person_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    # Half of the joint trace cannot be shared if one trace is over twice as long.
    near = (F.col("person_a") < F.col("person_b")) & (F.col("n_a") <= 2 * F.col("n_b")) & (F.col("n_b") <= 2 * F.col("n_a"))
    return a.join(b, "band").filter(near).select("person_a", "person_b").distinct()


def travelling_companions(log: DataFrame) -> DataFrame:
    """``person_a``, ``person_b``, ``n_shared`` places and their share of the joint trace.

    Every returned pair is exact; a pair at the very limit is missed in one of 20 cases,
    closer pairs less often.
    """
    signed = materialise(signed_traces(log))
    pairs = likely_companions(signed)
    for x in "ab":
        pairs = pairs.join(signed.select(F.col(PERSON).alias(f"person_{x}"), F.col("places").alias(f"places_{x}")), f"person_{x}")
    joint = F.size("places_a") + F.size("places_b") - F.col("n_shared")
    compared = pairs.withColumn("shared", F.array_intersect("places_a", "places_b")).withColumn("n_shared", F.size("shared").cast("bigint"))
    companions = compared.filter((2 * F.col("n_shared") >= joint) & (F.size(stations("shared")) >= 2))
    return companions.select("person_a", "person_b", "n_shared", (F.col("n_shared") / joint).alias("similarity"))
