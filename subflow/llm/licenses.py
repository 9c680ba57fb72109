"""License notices in texts, found by MinHash bands over overlapping windows.

Texts and notices are sequences of word shingles. A window is as long as a notice and moves by a
quarter of that length. Each band is the smallest value of the window's shingles under one hash
function, and equal bands retrieve the notice. A notice's band is the value of one of its shingles,
so only windows around such a shingle are worked out; no other window could have that band. With
``BANDS`` bands, a window whose shingles are to 80 % those of the notice is missed once in 390,000
times. A retrieved notice counts if enough of its shingles are there. SPDX tags, which are shorter than
a shingle, are read exactly. Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from subflow.llm.license_notices import NOTICES
from subflow.llm.quality_rules import let

SHINGLE, BANDS, CONTAINED = 5, 8, 0.8
#: Notices in one scan at most: the catalogue is part of the query.
MOST_NOTICES = 500
_SPDX_NAME = r"\(*[\w.+-]*[\w+]\)*"
_SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)"


def notices(spark: SparkSession) -> DataFrame:
    """The common notices as a table of ``license`` and ``notice``."""
    return spark.createDataFrame([(name, notice) for name, wordings in NOTICES.items() for notice in wordings], "license string, notice string")


def _shingles(text: Column) -> Column:
    """A hash of each run of words, without regard to case and punctuation at their ends; a shorter text is one run."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]*[\x20\x09-\x0D]+[^\p{L}\p{N}]*|[^\p{L}\p{N}]+$|^[^\p{L}\p{N}]+"), "")
    hashes = lambda w: F.slice(F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, SHINGLE)))), 1,
                               F.greatest(F.size(w) - SHINGLE + 1, F.least(F.size(w), F.lit(1))))
    return let(words, hashes)


def _tagged(text: Column) -> Column:
    """Licenses in SPDX tags, without exceptions and without "only" or "or later"."""
    tags = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SPDX_TAG), F.lit(1))
    names = lambda tag: F.split(F.regexp_replace(tag, r"[ \t]+WITH[ \t]+\S+|-only\b|-or-later\b|[+()]", ""), r"[ \t]+(?:AND|OR)[ \t]+")
    return F.flatten(F.transform(tags, names))


def _lowest(shingles: Column, band: Column) -> Column:
    """The shingle with the smallest value under the hash function of a band."""
    return F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, band).alias("value"), s.alias("shingle"))))["shingle"]


def _entries(known: DataFrame) -> list[Row]:
    """License, band, the band's shingle and all shingles of each notice: a bounded catalogue."""
    rows = known.where("license is not null").select("license", _shingles(F.col("notice")).alias("every")).where("size(every) > 0")
    bands = F.when(F.size("every") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    banded = rows.select("license", F.array_distinct("every").alias("every"), F.size("every").alias("length"), F.explode(bands).alias("band"))
    entries = banded.select("license", "band", "length", "every", _lowest(F.col("every"), F.col("band")).alias("shingle")).limit(BANDS * MOST_NOTICES + 1).collect()
    if len(entries) > BANDS * MOST_NOTICES:
        raise ValueError(f"more than {MOST_NOTICES} notices; scan for them in several runs")
    return entries


def find_notices(documents: DataFrame, known: DataFrame, text: str = "text", licenses: str = "licenses") -> DataFrame:
    """Add the sorted names of all licenses that each text has a notice or an SPDX tag of.

    ``known`` has ``license`` and ``notice``; a license can have several. A notice of fewer than ``SHINGLE``
    words is found only where it is the whole text. Texts without words have no notices, and notices without
    words or a license are in no text. An input column with the name of the added one is replaced.
    """
    entries = _entries(known)
    rows = documents.drop(licenses)
    if not entries:
        return rows.withColumn(licenses, F.array_sort(F.array_distinct(_tagged(F.col(text)))))
    # One expression as text: thousands of columns would take minutes to put together.
    catalogue = F.expr("array(" + ", ".join(
        f"named_struct('license', cast(X'{e.license.encode().hex()}' as string), 'band', {e.band}, 'length', {e.length}, 'step', {max(1, e.length // 4)}, "
        f"'shingle', cast({e.shingle} as bigint), 'every', cast(array({', '.join(map(str, e.every))}) as array<bigint>))" for e in entries) + ")")
    banded = sorted({e.shingle for e in entries})

    def scan(shingles: Column) -> Column:
        places = F.array_compact(F.transform(shingles, lambda s, i: F.when(s.isin(banded), i)))

        def at(i: Column) -> Column:
            def retrieved(e: Column) -> Column:
                steps = F.sequence(F.greatest(F.lit(0), F.ceil((i - e["length"] + 1) / e["step"]).cast("int")), F.floor(i / e["step"]).cast("int"))
                return F.exists(steps, lambda k: _lowest(F.slice(shingles, k * e["step"] + 1, e["length"]), e["band"]) == e["shingle"])

            def contained(e: Column) -> Column:
                first = F.greatest(F.lit(0), i - e["length"] + 1)
                around = F.slice(shingles, first + 1, 2 * e["length"])
                # More, not as many: short notices of two versions of a license share four shingles of five.
                return F.size(F.array_intersect(e["every"], around)) > CONTAINED * F.size(e["every"])

            same = F.filter(catalogue, lambda e: e["shingle"] == F.get(shingles, i))
            return F.transform(F.filter(same, lambda e: retrieved(e) & contained(e)), lambda e: e["license"])

        return F.array_sort(F.array_distinct(F.concat(F.flatten(F.transform(places, at)), _tagged(F.col(text)))))

    return rows.withColumn(licenses, let(_shingles(F.col(text)), scan))
