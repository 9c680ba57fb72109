"""Judge urls by a list of sites and folders, each allowed or blocked.

An entry is a host and the beginning of a path, such as ``example.com/en/``, and covers the host's
subdomains too. Every url has a few forms that could be listed: its host and parent domains, each with
the beginnings of its path that are as long as some listed path. A Bloom filter passes the forms that
may be listed to an exact join, which removes those that are not.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subflow.llm import bloom

#: The verdict on urls that no entry covers.
UNLISTED = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of a url; both empty without a ``://`` or a url."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _forms(sizes: Column) -> Column:
    """All entries that would cover a url, by its host and path and the lengths of listed paths."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(sizes, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    return F.flatten(F.transform(parents, lambda host: F.transform(starts, lambda path: F.concat(host, path))))


def judge(urls: DataFrame, entries: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the longest covering ``rule`` and its ``verdict`` to every row.

    ``entries`` has ``rule`` and ``verdict``; a rule is a host followed by a path that begins with "/".
    Of equal rules with different verdicts, "block" wins. Entries without a rule or verdict are passed
    over. Rows without a listed form have a null rule and are allowed. Input columns with the names of
    added ones are replaced.
    """
    entries = entries.where("rule is not null and verdict is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    sizes = entries.select((F.length("rule") - F.instr("rule", "/") + 1).alias("size")).distinct()
    sizes = [row.size for row in sizes.collect()]
    passing = urls.sparkSession.sparkContext.broadcast(bloom.build(entries.select(F.xxhash64("rule").alias("key")), "key"))
    host, path = host_and_path(F.col(url))
    rows = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})

    def may_be_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bloom.may_contain(passing.value, batch.column("key").to_numpy())))

    lengths = F.array(*map(F.lit, sizes)) if sizes else F.expr("cast(array() as array<int>)")
    forms = rows.select("host", "path").distinct().select("host", "path", F.explode(_forms(lengths)).alias("rule"))
    forms = forms.withColumn("key", F.xxhash64("rule"))
    hits = forms.mapInArrow(may_be_listed, forms.schema).join(entries, "rule")
    longest = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule"))
    found = hits.groupBy("host", "path").agg(longest.alias("best")).select("host", "path", "best.*")
    return rows.join(found, ["host", "path"], "left").select(
        *rows.columns, "rule", F.coalesce("verdict", F.lit(UNLISTED)).alias("verdict"))
